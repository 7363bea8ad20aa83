"""Jobs that build, validate and version the vehicle dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import event_time, is_valid_ts
from haulwatch.operators import dimension
from haulwatch.operators.alerts import ALERT_COLUMNS, flatten_alert_log
from haulwatch.operators.keyed import ConstraintError
from haulwatch.run import Run
from haulwatch.schemas import ATTRIBUTES
from haulwatch.settings import Settings
from haulwatch.sources.inputs import Inputs
from haulwatch.sources.ranges import split_id_range, read_in_ranges

# Vehicle ids below this value are always seeded, even if they have not sent any telemetry yet.
SEED_FLEET_SIZE = 150


@job
def vehicle_dimension_seed(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Seed the dimension with placeholders for the initial fleet and every vehicle in the feeds.

    Existing rows are left unchanged, so the job is idempotent.

    Returns:
        The stored dimension, one row per vehicle.
    """
    run = Run(spark, settings, "vehicle_dimension_seed")
    vehicles = spark.range(SEED_FLEET_SIZE).toDF("vehicle_id")
    for feed in ("vehicle_location", "vehicle_info"):
        vehicles = vehicles.unionByName(run.inputs.table(feed).select("vehicle_id"))
    seeds = dimension.build_seed_rows(
        vehicles.where(F.col("vehicle_id") >= 0).distinct()
    )
    table = run.snapshot("dimension")
    return table.replace(
        dimension.insert_if_absent(table.read(), seeds) if table.exists() else seeds
    )


@job
def vehicle_dimension_load(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Insert the earliest request for each vehicle that is not yet in the dimension.

    Requests with nulls are quarantined, and the new version is published only after its key and
    required columns pass validation. ``request_id`` identifies the source of each inserted row.

    Returns:
        The dimension after loading, one row per vehicle.
    """
    run = Run(spark, settings, "vehicle_dimension_load")
    requests = run.inputs.table("vehicle_requests")
    run.snapshot("quarantine").replace(dimension.incomplete_requests(requests))
    table = run.snapshot("dimension")
    initial = run.inputs.description().withColumn(
        "request_id", F.lit(None).cast("bigint")
    )
    existing = table.read_or_create(initial)
    loaded = dimension.insert_if_absent(
        existing, dimension.get_earliest_requests(requests)
    )
    return table.replace(loaded, verify=dimension.require_valid)


@job
def dimension_upsert(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Upsert the latest request for each vehicle into the stored dimension.

    Requests with nulls are quarantined. ``action`` records this run's outcome for each vehicle.

    Returns:
        One row per vehicle, marked ``inserted``, ``updated`` or ``unchanged``.
    """
    run = Run(spark, settings, "dimension_upsert")
    requests = run.inputs.table("vehicle_requests")
    run.snapshot("quarantine").replace(dimension.incomplete_requests(requests))
    table = run.snapshot("dimension")
    existing = table.read_or_create(run.inputs.description())
    return table.replace(dimension.upsert_latest(existing, requests)).drop(
        *dimension.REQUEST_ORDER
    )


@job
def dimension_validate(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Validate requests against the unique key, required column and plate format rules.

    Returns:
        One row per request and violated ``rule``: ``null_<column>``, ``key_exists``,
        ``key_repeated`` or ``bad_plate``.
    """
    inputs = Inputs(spark, settings)
    return dimension.find_violations(
        inputs.table("vehicle_requests"), inputs.description()
    )


@job
def dimension_spelling_variants(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Find spelling variants of brand and driver names, which form separate groups in reports.

    Returns:
        One row per variant other than the name's most common spelling, with vehicle counts for
        both spellings.
    """
    return dimension.find_spelling_variants(Inputs(spark, settings).description())


@job
def dimension_history(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Build the SCD Type 2 history of each vehicle's brand, driver and plate.

    Returns:
        One row per vehicle and version. ``valid_from`` is null for the version before any request,
        and ``valid_to`` is null for the current version.
    """
    run = Run(spark, settings, "dimension_history")
    history = dimension.build_version_history(
        run.inputs.description(), run.inputs.table("vehicle_requests")
    )
    return run.snapshot("history").replace(history)


@job
def alerts_enriched_as_of(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Enrich each logged alert with its vehicle's attributes as of the alert's event time.

    Returns:
        One row per logged alert with a valid timestamp. ``request_id`` identifies the request in
        effect at that time, and is null if the original attributes still applied.
    """
    inputs = Inputs(spark, settings)
    alerts = (
        flatten_alert_log(inputs.table("alert_log"))
        .where(is_valid_ts("ts"))
        .select(*ALERT_COLUMNS)
    )
    return dimension.enrich_as_of(
        alerts, event_time("ts"), inputs.description(), inputs.table("vehicle_requests")
    )


@job
def dimension_range_snapshot(
    spark: SparkSession, settings: Settings | str
) -> DataFrame:
    """Snapshot the dimension by reading id ranges from its source in parallel.

    Each range is a separate read, so the snapshot is published only if its row count matches the
    source's row count when the ranges were computed.

    Returns:
        The stored snapshot, one row per vehicle, with its range number.
    """
    run = Run(spark, settings, "dimension_range_snapshot")
    source = run.inputs.description()
    source_stats = source.agg(F.min("vehicle_id"), F.max("vehicle_id"), F.count("*"))
    min_id, max_id, expected = source_stats.first()
    ranges = split_id_range(min_id or 0, max_id or 0, run.settings.snapshot_ranges)

    def validate_row_count(snapshot: DataFrame) -> None:
        if (actual := snapshot.count()) != expected:
            raise ConstraintError(
                f"the snapshot has {actual} rows, but its source had {expected}"
            )

    df = read_in_ranges(source, "vehicle_id", ranges)
    return run.snapshot("dimension").replace(
        df.select("vehicle_id", "range_no", *ATTRIBUTES), verify=validate_row_count
    )
