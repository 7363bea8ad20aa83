"""Helpers that limit the memory use of Arrow kernels and the disk use of multi-step jobs."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from haulwatch.session import set_defaults
from haulwatch.sinks.folders import Folder
from haulwatch.sinks.scratch import create_scratch_folder, temporary_scratch

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Kernel = Callable[[object, Iterator[pa.Array]], Iterator[pa.Array]]


def apply_kernel(
    spark: SparkSession, kernel: Kernel, model: object, column: Column, return_type: str
) -> Column:
    """Apply ``kernel(model, batches)`` to ``column`` as an Arrow UDF, called once per task.

    Batches are limited to a few megabytes unless the session already configures a batch size.
    """
    set_defaults(spark, {BATCH_BYTES_CONF: str(4 * 2**20)})

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return kernel(model, batches)

    # Marked nondeterministic only to stop Spark from re-evaluating it for a filter on its result.
    return F.arrow_udf(run, return_type).asNondeterministic()(column)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Folder]:
    """Clean up the intermediate data of a sequence of steps that each write a table.

    Spark removes shuffle files after each step, and staged tables are deleted when the context
    exits. Write the final result to the yielded folder, which is kept.
    """
    output_folder = create_scratch_folder(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        with temporary_scratch():
            yield output_folder
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
