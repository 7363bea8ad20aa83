"""Position log archive, partitioned by arrival date."""

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch import schemas
from haulwatch.catalog import job
from haulwatch.functions.clock import utc_date
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.folders import Draft, Folder
from haulwatch.sinks.scratch import stage
from haulwatch.sinks.snapshots import VERSION_PREFIX, latest_version, publish_version
from haulwatch.sinks.tables import empty_dataframe

RETENTION = timedelta(days=7)
EPOCH = datetime.fromtimestamp(0, UTC)
MANIFEST = "_manifest.json"


class Archive:
    """A versioned archive that rewrites only the date partitions that changed.

    Each version's manifest maps every date to its partition folder and lists the folders that the
    version ``retired``. These are no longer read and should be deleted by storage lifecycle rules.
    """

    def __init__(self, folder: Folder):
        self._folder = folder

    def read(self) -> DataFrame:
        """Read the archived rows, including their ``arrival_date``."""
        spark = self._folder.spark
        schema = schemas.INPUT_SCHEMAS["vehicle_location"]
        paths = [(self._folder / name).path for name in self._dates().values()]
        df = (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else empty_dataframe(spark, schema)
        )
        return _with_arrival_date(df)

    def update(self, log: DataFrame, cutoff: datetime) -> None:
        """Add rows that are not yet archived and expire rows that arrived before the cutoff."""
        existing = self.read()
        old_paths = self._dates()
        is_retained = F.col("arrived_at") >= cutoff
        new_rows = log.where(is_retained).join(existing, "log_seq", "anti")
        changed_dates = (
            existing.where(~is_retained)
            .unionByName(new_rows)
            .select("arrival_date")
            .distinct()
        )
        dates = [day for (day,) in changed_dates.collect()]
        rows = existing.where(
            is_retained & F.col("arrival_date").isin(dates)
        ).unionByName(new_rows)
        version = f"{VERSION_PREFIX}{max(self._folder.numbers(VERSION_PREFIX), default=-1) + 1}"

        def write_version(draft: Draft) -> None:
            draft.write_rows(rows, partition_by=["arrival_date"])
            new_paths = {
                day: old_paths[day] for day in old_paths.keys() - set(map(str, dates))
            }
            for name in draft.names():
                if name.startswith("arrival_date="):
                    new_paths[name.partition("=")[2]] = f"{version}/{name}"
            retired = sorted(set(old_paths.values()) - set(new_paths.values()))
            draft.write_text(
                MANIFEST, json.dumps({"dates": new_paths, "retired": retired})
            )

        if dates:
            publish_version(self._folder, write_version)

    def _dates(self) -> dict[str, str]:
        version = latest_version(self._folder)
        return json.loads(version.read_text(MANIFEST))["dates"] if version else {}


@job
def location_archive_retention(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Archive the position log by arrival date and expire rows older than seven days.

    Age is relative to the latest message, not the wall clock. Fully expired partitions are dropped
    without a rewrite; only the cutoff date's partition and those with new rows are written.

    Returns:
        One row per arrival date, with the retained and expired row counts and the lowest retained
        ``log_seq``.
    """
    run = Run(spark, settings, "location_archive_retention")
    log = _with_arrival_date(run.inputs.table("vehicle_location"))
    archive = Archive(run.folder / "archive")
    arrival_stats = stage(
        log.groupBy("arrival_date").agg(
            F.count("*").alias("rows"), F.max("arrived_at").alias("newest")
        )
    )
    (latest_arrival_us,) = arrival_stats.agg(F.unix_micros(F.max("newest"))).first()
    archive.update(
        log, cutoff=EPOCH + timedelta(microseconds=latest_arrival_us or 0) - RETENTION
    )

    by_date = archive.read().groupBy("arrival_date")
    retained_stats = by_date.agg(
        F.count("*").alias("kept_rows"), F.min("log_seq").alias("first_kept_seq")
    )
    expired_count = (F.col("rows") - F.col("kept_rows")).alias("expired_rows")
    return (
        arrival_stats.join(retained_stats, "arrival_date", "left")
        .fillna({"kept_rows": 0})
        .select("arrival_date", "kept_rows", expired_count, "first_kept_seq")
    )


def _with_arrival_date(df: DataFrame) -> DataFrame:
    return df.withColumn("arrival_date", utc_date("arrived_at"))
