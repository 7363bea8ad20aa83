"""Data quality reports for the position and engine feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import floor_div, is_true
from haulwatch.functions.clock import (
    DAY_MS,
    HOUR_MS,
    MINUTE_MS,
    SECOND_MS,
    is_valid_ts,
    utc_date,
)
from haulwatch.operators import feeds
from haulwatch.operators.lateness import with_lateness
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.series import Series
from haulwatch.operators.speed import TRIP_GAP_MS, by_vehicle_time
from haulwatch.settings import Settings
from haulwatch.sources.inputs import Inputs

CANDIDATE_DELAYS_MS = (
    SECOND_MS,
    5 * SECOND_MS,
    MINUTE_MS,
    HOUR_MS,
    2 * HOUR_MS,
    DAY_MS,
)
HEAVY_HITTER_PERCENT = 1
# Allow for this much delivery latency before reporting clock skew.
CLOCK_TOLERANCE_MIN = 1
# A sensor is stuck once its temperature is constant for both this many readings and this duration.
MIN_STUCK_READINGS = 10
MIN_STUCK_DURATION_MS = 10 * MINUTE_MS


@job
def feed_health_daily(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Count invalid, duplicate (resent) and out-of-order messages per feed and arrival date.

    Returns:
        One row per feed and date. Duplicate and out-of-order messages are detected against all
        earlier valid messages from the same vehicle, and a message can be both.
    """
    keys = ["feed", "arrival_date"]
    messages = (
        Inputs(spark, settings)
        .both_feeds()
        .withColumn("arrival_date", utc_date("arrived_at"))
    )
    is_valid = feeds.rejection_reason().isNull()
    valid = messages.where(is_valid)
    totals = messages.groupBy(*keys).agg(
        F.count("*").alias("messages"),
        F.count_if(~is_valid).alias("invalid"),
        F.count_distinct(F.when(is_valid, F.col("vehicle_id"))).alias("vehicles"),
    )
    distinct_counts = (
        valid.groupBy(
            "feed",
            "vehicle_id",
            "ts",
            "lat",
            "lon",
            "engine_temperature",
            "average_rpm",
        )
        .agg(F.min_by("arrival_date", "log_seq").alias("arrival_date"))
        .groupBy(*keys)
        .agg(F.count("*").alias("originals"))
    )
    out_of_order_counts = (
        Series.of(valid, ["vehicle_id", "feed"], ["log_seq"])
        .running(newest_ts=(F.max, "ts"))
        .rows.groupBy(*keys)
        .agg(F.count_if(F.col("ts") < F.col("newest_ts")).alias("out_of_order"))
    )
    duplicate_count = F.col("messages") - F.col("invalid") - F.col("originals")
    return (
        totals.join(distinct_counts, keys, "left")
        .join(out_of_order_counts, keys, "left")
        .fillna(0)
        .select(
            *keys,
            "messages",
            "invalid",
            duplicate_count.alias("resent"),
            "out_of_order",
            "vehicles",
        )
    )


@job
def watermark_delay_sweep(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Measure how many fixes and vehicles each watermark delay would drop, to help choose one.

    Returns:
        One row per candidate delay, with counts of late fixes, vehicles with any late fix and
        vehicles with only late fixes.
    """
    inputs = Inputs(spark, settings)
    late_cols = {delay: f"late_{delay}" for delay in CANDIDATE_DELAYS_MS}
    per_vehicle = (
        with_lateness(inputs.fixes(), by_arrival=inputs.is_topic("vehicle_location"))
        .groupBy("vehicle_id")
        .agg(
            F.count("*").alias("fixes"),
            *(
                F.count_if(F.col("lateness_ms") > delay).alias(name)
                for delay, name in late_cols.items()
            ),
        )
    )
    delay_metrics = (
        F.struct(
            F.lit(delay).cast("bigint").alias("delay_ms"),
            F.zeroifnull(F.sum("fixes")).alias("fixes"),
            F.zeroifnull(F.sum(name)).alias("late_fixes"),
            F.count_if(F.col(name) > 0).alias("vehicles_hit"),
            F.count_if(F.col(name) == F.col("fixes")).alias("vehicles_lost"),
        )
        for delay, name in late_cols.items()
    )
    return per_vehicle.agg(F.array(*delay_metrics).alias("outcomes")).select(
        F.inline("outcomes")
    )


@job
def clock_offsets(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Find vehicles with clock skew, whose messages a watermark would drop.

    ``behind_min`` is the mode of the delay between a vehicle's event time and arrival time, in
    whole minutes. Unlike the mean, it is robust to late deliveries and outlier timestamps.

    Returns:
        One row per vehicle with a valid message; its ``status`` is ``ok``, ``behind`` or ``ahead``.
    """
    delay_ms = F.unix_millis("arrived_at") - F.col("ts")
    delay_min = floor_div(delay_ms + MINUTE_MS // 2, MINUTE_MS).alias("delay_min")
    status = (
        F.when(F.col("behind_min") > CLOCK_TOLERANCE_MIN, "behind")
        .when(F.col("behind_min") < -CLOCK_TOLERANCE_MIN, "ahead")
        .otherwise("ok")
    )
    return (
        Inputs(spark, settings)
        .both_feeds()
        .where(feeds.rejection_reason().isNull())
        .groupBy("vehicle_id", delay_min)
        .count()
        .groupBy("vehicle_id")
        .agg(
            F.sum("count").alias("messages"),
            F.min_by("delay_min", F.struct(-F.col("count"), "delay_min")).alias(
                "behind_min"
            ),
            F.max("count").alias("agreeing_messages"),
        )
        .withColumn("status", status)
    )


@job
def stuck_sensors(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Find the periods in which a sensor reported a constant temperature while the rpm changed.

    A stuck sensor passes every range check but would not report an overheating engine.

    Returns:
        One row per period of at least ten readings and ten minutes, with its rpm range.
    """
    readings = Inputs(spark, settings).readings().dropna(subset="engine_temperature")
    is_same_trip = F.col("ts") - F.col("prev_ts") <= TRIP_GAP_MS
    is_repeat = is_true(
        is_same_trip & (F.col("engine_temperature") == F.col("prev_temperature"))
    )
    return (
        by_vehicle_time(readings)
        .lag(prev_ts="ts", prev_temperature="engine_temperature")
        .running(run_no=(F.sum, (~is_repeat).cast("int")))
        .rows.groupBy("vehicle_id", "run_no", "engine_temperature")
        .agg(
            F.min("ts").alias("start_ts"),
            F.max("ts").alias("end_ts"),
            F.count("*").alias("readings"),
            F.min("average_rpm").alias("min_rpm"),
            F.max("average_rpm").alias("max_rpm"),
        )
        .where(F.col("readings") >= MIN_STUCK_READINGS)
        .where(F.col("end_ts") - F.col("start_ts") >= MIN_STUCK_DURATION_MS)
        .where(F.col("min_rpm") < F.col("max_rpm"))
        .drop("run_no")
    )


@job
def sensor_range_check(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Flag engine readings that are outside the declared ranges or come from unknown vehicles.

    Returns:
        One row per invalid reading, with a flag each for vehicle, temperature, rpm and timestamp.
    """
    inputs = Inputs(spark, settings)
    known_vehicles = inputs.description().select(
        "vehicle_id", F.lit(True).alias("known")
    )
    checks = {
        "bad_vehicle": F.col("known"),
        "bad_temperature": feeds.in_declared_range("engine_temperature"),
        "bad_rpm": feeds.in_declared_range("average_rpm"),
        "bad_ts": is_valid_ts("ts"),
    }
    return (
        lookup_join(
            inputs.table("vehicle_info"), known_vehicles, "vehicle_id", ["log_seq"]
        )
        .select(
            "log_seq",
            "vehicle_id",
            "engine_temperature",
            "average_rpm",
            "ts",
            *((~is_true(is_valid)).alias(flag) for flag, is_valid in checks.items()),
        )
        .where(F.greatest(*checks))
    )


@job
def fleet_coverage(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Reconcile the vehicle dimension with both feeds to find unknown vehicles and missing data.

    Returns:
        One row per vehicle present in any of the three tables, with its message counts and a
        ``status`` of ``ok``, ``partial`` (one feed only), ``silent`` (neither feed) or
        ``undescribed`` (not in the dimension).
    """
    inputs = Inputs(spark, settings)
    combined = inputs.both_feeds().unionByName(
        inputs.description(), allowMissingColumns=True
    )
    status = (
        F.when(~F.col("described"), "undescribed")
        .when(F.greatest("position_rows", "engine_rows") == 0, "silent")
        .when(F.least("position_rows", "engine_rows") == 0, "partial")
        .otherwise("ok")
    )
    return (
        combined.where(F.isnotnull("vehicle_id"))
        .groupBy("vehicle_id")
        .agg(
            F.bool_or(F.isnull("feed")).alias("described"),
            F.count_if(F.col("feed") == feeds.POSITION_FEED).alias("position_rows"),
            F.count_if(F.col("feed") == feeds.ENGINE_FEED).alias("engine_rows"),
            F.max("arrived_at").alias("last_heard"),
        )
        .withColumn("status", status)
    )


@job
def chatty_vehicles_approx(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Find heavy hitters: vehicles that send at least one percent of a day's position messages.

    An estimate would suffice, but the counts are exact: map-side aggregation per vehicle costs
    no more than a sketch and the second pass that it would need.

    Returns:
        One row per arrival date and heavy hitter, with its message count and the daily total.
    """
    vehicle_counts = (
        Inputs(spark, settings)
        .table("vehicle_location")
        .where(F.isnotnull("vehicle_id"))
        .groupBy(utc_date("arrived_at").alias("arrival_date"), "vehicle_id")
        .agg(F.count("*").alias("messages"))
    )
    daily_totals = vehicle_counts.groupBy("arrival_date").agg(
        F.sum("messages").alias("day_messages")
    )
    is_heavy_hitter = (
        F.col("messages") * 100 >= F.col("day_messages") * HEAVY_HITTER_PERCENT
    )
    return vehicle_counts.join(daily_totals, "arrival_date").where(is_heavy_hitter)
