"""Run context for jobs that write output: settings, inputs and output folder."""

import json
import logging
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from haulwatch.settings import Settings
from haulwatch.sinks.folders import Folder
from haulwatch.sinks.scratch import create_scratch_folder
from haulwatch.sinks.snapshots import SnapshotTable
from haulwatch.sources.inputs import Inputs

logger = logging.getLogger(__name__)


class Run:
    """Context for a single job run, providing access to its inputs and output tables."""

    def __init__(self, spark: SparkSession, settings: Settings | str, job_name: str):
        self.spark = spark
        self.job_name = job_name
        self.settings = Settings.of(settings)
        self.inputs = Inputs(spark, self.settings)
        output_dir = self.settings.output_dir
        root = Folder(spark, output_dir) if output_dir else create_scratch_folder(spark)
        self.folder = root / job_name

    def snapshot(self, name: str) -> SnapshotTable:
        """Return the named snapshot table for this job. Each write replaces the whole table."""
        return SnapshotTable(self.folder / name)

    def report(self, batch: int | None = None, **metrics: float | None) -> None:
        """Log metrics for this run or micro-batch and write them as JSON alongside the tables."""
        payload = json.dumps(metrics)
        label = (
            f"{datetime.now(UTC):%Y%m%dT%H%M%S.%f}"
            if batch is None
            else f"{batch:012d}"
        )
        logger.info("%s %s: %s", self.job_name, label, payload)
        (self.folder / "_reports").write_text(
            f"{label}-{next(iter(metrics))}.json", payload
        )

    def forward(self, sink: str, df: DataFrame) -> None:
        """Append rows to an external sink, if configured, with at-least-once delivery."""
        endpoint = self.settings.sinks.get(sink)
        if endpoint is not None:
            df.write.save(
                endpoint.path, endpoint.format, "append", **endpoint.spark_options()
            )
