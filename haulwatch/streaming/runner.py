"""Run streaming queries with batch IDs that are unique across consumers."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from haulwatch.run import Run
from haulwatch.session import set_defaults
from haulwatch.sinks.folders import Folder
from haulwatch.sinks.scratch import cached, stage, temporary_scratch
from haulwatch.sinks.tables import BATCH

# Vehicle state never expires, so store it on disk in RocksDB instead of on the heap.
STATE_STORE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

REPORT_INTERVAL_S = 5

BatchHandler = Callable[[DataFrame, int], object]


def run_stream(
    run: Run,
    stream: DataFrame,
    handler: BatchHandler,
    *,
    replayable: bool,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
    flush_every: str | None = None,
) -> None:
    """Call ``handler`` with each micro-batch and its ID, until the stream ends or is stopped.

    Args:
        replayable: Whether ``handler`` is idempotent for rows it has already processed. Required
            for a new consumer to replay the inputs into the same tables.
        prepare: Transformation applied to each micro-batch. The result is cached, so it is
            computed once even if ``handler`` reads it repeatedly.
        flush_every: Trigger interval used to process the backlog when ``trigger_interval`` is
            unset. Data that arrives in the meantime is also processed.
    """
    first_batch_id = _first_batch_id(run, replayable)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(), cached(prepare(batch_df)) as prepared_df:
            handler(prepared_df, first_batch_id + batch_id)

    _start_and_wait(run, stream.writeStream.foreachBatch(process_batch), flush_every)


def run_aggregate(run: Run, aggregate_df: DataFrame, handler: BatchHandler) -> None:
    """Run a streaming aggregation, calling ``handler`` with each micro-batch's updated groups.

    The number of rows dropped by a watermark, if any, is added to the micro-batch's report.
    """
    set_defaults(run.spark, STATE_STORE_OPTIONS)
    first_batch_id = _first_batch_id(run, replayable=True)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Spark only commits state once the batch is fully consumed, so materialize it even on a
        # retry where all tables are already written.
        with temporary_scratch():
            handler(stage(batch_df), first_batch_id + batch_id)

    _start_and_wait(
        run, aggregate_df.writeStream.outputMode("update").foreachBatch(process_batch)
    )


def _consumer_folder(run: Run) -> Folder:
    return run.folder / "_consumers" / run.settings.consumer


def _first_batch_id(run: Run, replayable: bool) -> int:
    """Return the consumer's first batch ID, persisting it on first use.

    Spark's IDs start at 0 for every consumer, so a new consumer is offset past the stored batches.
    """
    consumer_folder = _consumer_folder(run)
    if not (consumer_folder / "first_batch").exists():
        tables = [
            run.folder / name for name in run.folder.names() if not name.startswith("_")
        ]
        if tables and not replayable:
            raise ValueError(
                f"{run.job_name} would count rows twice: replay into a new output_dir"
            )
        last_batch_id = max(
            (batch_id for table in tables for batch_id in table.numbers(BATCH)),
            default=-1,
        )
        consumer_folder.write_text("first_batch", str(last_batch_id + 1))
    return int(consumer_folder.read_text("first_batch"))


def _start_and_wait(
    run: Run, writer: DataStreamWriter, flush_every: str | None = None
) -> None:
    interval = run.settings.trigger_interval or flush_every
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    checkpoint = (_consumer_folder(run) / "checkpoint").path
    query = writer.trigger(**trigger).option("checkpointLocation", checkpoint).start()
    try:
        if interval and not run.settings.trigger_interval:
            query.processAllAvailable()
        else:
            while not query.awaitTermination(REPORT_INTERVAL_S):
                _report_watermark_drops(run, query)
            _report_watermark_drops(run, query)
    finally:
        query.stop()


def _report_watermark_drops(run: Run, query: StreamingQuery) -> None:
    """Report the number of rows dropped by the watermark in recent micro-batches.

    Spark counts them after partial aggregation, so this is a lower bound.
    """
    for progress in query.recentProgress:
        if dropped_count := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            batch_id = (
                int(_consumer_folder(run).read_text("first_batch")) + progress.batchId
            )
            run.report(batch_id, dropped_by_watermark=dropped_count)
