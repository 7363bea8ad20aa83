"""Statistics on engine temperature and rpm."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions.clock import MINUTE_MS
from haulwatch.operators.alerts import is_over_revving, is_overheating
from haulwatch.operators.feeds import in_range_readings
from haulwatch.operators.lookup import lookup_join
from haulwatch.operators.time_joins import add_trailing_aggregates
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage
from haulwatch.sources.inputs import Inputs

ROLLING_WINDOW_MS = 10 * MINUTE_MS
MIN_BASELINE_READINGS = 30
# Above this, temperature and rpm are effectively collinear and their covariance matrix is singular.
MAX_SQUARED_CORRELATION = 0.999
# The 99th percentile of the chi-squared distribution with two degrees of freedom.
ANOMALY_THRESHOLD = 9.21


@job
def engine_rolling_stats(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Compute trailing ten-minute statistics for each reading, to distinguish trends from spikes.

    Returns:
        One row per valid reading, with the reading count, mean and max temperature and mean rpm
        over its vehicle's window. Fault codes are aggregated like any other value.
    """
    readings = Inputs(spark, settings).readings()
    probes = readings.select("log_seq", "vehicle_id", "ts")
    window_stats = add_trailing_aggregates(
        probes,
        readings,
        ["vehicle_id"],
        ages_ms=(0, ROLLING_WINDOW_MS),
        readings=(F.sum, F.lit(1)),
        temperatures=(F.sum, F.isnotnull("engine_temperature").cast("int")),
        temperature_sum=(F.sum, "engine_temperature"),
        max_temperature=(F.max, "engine_temperature"),
        rpms=(F.sum, F.isnotnull("average_rpm").cast("int")),
        rpm_sum=(F.sum, "average_rpm"),
    )
    return window_stats.select(
        *probes.columns,
        "readings",
        F.try_divide("temperature_sum", "temperatures").alias("mean_temperature"),
        "max_temperature",
        F.try_divide("rpm_sum", "rpms").alias("mean_rpm"),
    )


@job
def engine_temperature_fit(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Regress temperature on rpm per brand, to show which vehicles run hotter than predicted.

    Readings are pre-aggregated per vehicle. The sums are exact decimals, which avoids catastrophic
    cancellation in the least-squares formulas.

    Returns:
        One row per vehicle in the dimension table with an in-range reading: its brand's slope and
        intercept, its mean temperature, and the predicted temperature at its mean rpm.
    """
    inputs = Inputs(spark, settings)
    x = F.col("average_rpm")
    y = F.col("engine_temperature")
    terms = {"n": F.lit(1), "x": x, "y": y, "xx": x * x, "xy": x * y}
    vehicle_sums = stage(
        in_range_readings(inputs.table("vehicle_info"))
        .groupBy("vehicle_id")
        .agg(
            *(
                F.sum(term.cast("decimal(14, 0)")).alias(name)
                for name, term in terms.items()
            )
        )
        .join(inputs.description().select("vehicle_id", "vehicle_brand"), "vehicle_id")
    )
    n, sum_x, sum_y, sum_xx, sum_xy = map(F.sum, terms)
    scaled_var = n * sum_xx - sum_x * sum_x
    scaled_cov = n * sum_xy - sum_x * sum_y
    slope = F.zeroifnull(
        F.try_divide(scaled_cov.cast("double"), scaled_var.cast("double"))
    )
    brand_fits = vehicle_sums.groupBy("vehicle_brand").agg(
        slope.alias("slope"), ((sum_y - slope * sum_x) / n).alias("intercept")
    )
    mean_rpm, mean_temperature = (
        F.col(name).cast("double") / F.col("n") for name in ("x", "y")
    )
    return vehicle_sums.join(brand_fits, "vehicle_brand").select(
        "vehicle_id",
        "vehicle_brand",
        "slope",
        "intercept",
        F.col("n").cast("bigint").alias("readings"),
        mean_temperature.alias("mean_temperature"),
        (F.col("intercept") + F.col("slope") * mean_rpm).alias("expected_temperature"),
    )


@job
def engine_anomaly_scores(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Flag readings that are anomalous for their vehicle, which fixed limits can miss.

    ``score`` is the squared Mahalanobis distance from the vehicle's stored baseline.

    Returns:
        One row per anomalous reading. ``over_limit`` is true if it also exceeds a fixed limit.
    """
    run = Run(spark, settings, "engine_anomaly_scores")
    readings = in_range_readings(run.inputs.table("vehicle_info"))
    baselines = run.snapshot("baselines").replace(_compute_baselines(readings))
    z_temp = (F.col("engine_temperature") - F.col("mean_temperature")) / F.col(
        "sd_temperature"
    )
    z_rpm = (F.col("average_rpm") - F.col("mean_rpm")) / F.col("sd_rpm")
    corr = F.col("correlation")
    limits = run.settings.limits
    score = (z_temp * z_temp - 2 * corr * z_temp * z_rpm + z_rpm * z_rpm) / (
        1 - corr**2
    )
    return (
        lookup_join(readings, baselines, "vehicle_id", ["log_seq"], "inner")
        .select(
            "log_seq",
            "vehicle_id",
            "engine_temperature",
            "average_rpm",
            score.alias("score"),
            (is_overheating(limits) | is_over_revving(limits)).alias("over_limit"),
        )
        .where(F.col("score") > ANOMALY_THRESHOLD)
    )


def _compute_baselines(readings: DataFrame) -> DataFrame:
    """Compute each vehicle's mean, standard deviation and correlation of temperature and rpm.

    Vehicles with too few readings or a near-singular covariance matrix are excluded.
    """
    sd_temperature = F.stddev_samp("engine_temperature")
    sd_rpm = F.stddev_samp("average_rpm")
    covariance = F.covar_samp("engine_temperature", "average_rpm")
    return (
        readings.groupBy("vehicle_id")
        .agg(
            F.count("*").alias("readings"),
            F.avg("engine_temperature").alias("mean_temperature"),
            F.avg("average_rpm").alias("mean_rpm"),
            sd_temperature.alias("sd_temperature"),
            sd_rpm.alias("sd_rpm"),
            F.try_divide(covariance, sd_temperature * sd_rpm).alias("correlation"),
        )
        .where(F.col("readings") >= MIN_BASELINE_READINGS)
        .where(F.col("correlation") ** 2 < MAX_SQUARED_CORRELATION)
    )
