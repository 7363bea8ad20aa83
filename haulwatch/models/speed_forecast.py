"""Forecasting model for each vehicle's next cruising speed."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulwatch.catalog import job
from haulwatch.functions import clamp
from haulwatch.functions.clock import HOUR_MS
from haulwatch.models.training import fit_and_save, is_held_out
from haulwatch.operators.speed import (
    FAST_KMH,
    SLOW_KMH,
    TRIP_GAP_MS,
    by_vehicle_time,
    cruising_moves,
)
from haulwatch.run import Run
from haulwatch.settings import Settings
from haulwatch.sinks.scratch import stage

FEATURES = (
    "prev_speed_kmh",
    "prev_exact_kmh",
    "older_exact_kmh",
    "usual_kmh",
    "shaky_deviation",
)
# Speeds measured over an interval of this length have a signal-to-noise ratio of about 1.
NOISY_INTERVAL_MS = 5_000


@job
def next_speed_forecast(spark: SparkSession, settings: Settings | str) -> DataFrame:
    """Train a model to predict a vehicle's next cruising speed from its earlier speeds.

    A linear regression is trained on all but the last 72 hours and saved; its error is reported on
    that holdout. If the training set is empty, the forecast falls back to the previous speed.

    Returns:
        One row per cruising speed that follows another in the same trip, with that previous speed,
        the forecast, and whether the row was ``held_out``.
    """
    run = Run(spark, settings, "next_speed_forecast")
    held_out = is_held_out(run.inputs.table("vehicle_location"))
    examples_df = stage(examples(run.inputs.fixes().withColumn("held_out", held_out)))
    train_df = examples_df.where(~F.col("held_out"))
    if train_df.isEmpty():
        scored_df = examples_df.withColumn("prediction", F.col("prev_speed_kmh"))
    else:
        estimator = LinearRegression(
            labelCol="speed_kmh", solver="normal", regParam=1e-3
        )
        scored_df = fit_and_save(run, estimator, FEATURES, train_df).transform(
            examples_df
        )
    forecast_df = scored_df.select(
        "log_seq",
        "vehicle_id",
        "speed_kmh",
        "prev_speed_kmh",
        "held_out",
        clamp("prediction", SLOW_KMH, FAST_KMH).alias("predicted_kmh"),
    )
    metrics_df = forecast_df.where("held_out").agg(
        F.count("*").alias("held_out_rows"),
        _mean_squared_error("predicted_kmh").alias("mean_squared_error"),
        _mean_squared_error("prev_speed_kmh").alias("previous_speed_error"),
    )
    run.report(**metrics_df.first().asDict())
    return forecast_df


def examples(fixes: DataFrame) -> DataFrame:
    """Build features from earlier GPS fixes for each cruising speed after the first in a trip.

    Speeds computed over whole seconds are noisy, so the features also use the exact elapsed time.
    """
    exact_kmh = clamp(F.col("km") / F.col("elapsed_ms") * HOUR_MS, SLOW_KMH, FAST_KMH)
    base_cols = ["log_seq", "vehicle_id", "held_out", "speed_kmh"]
    speeds_df = cruising_moves(fixes).select(
        *base_cols, "ts", "elapsed_ms", exact_kmh.alias("exact_kmh")
    )
    history = (
        by_vehicle_time(stage(speeds_df))
        .lag(
            prev_ts="ts",
            prev_elapsed_ms="elapsed_ms",
            prev_speed_kmh="speed_kmh",
            prev_exact_kmh="exact_kmh",
        )
        .preceding(earlier=(F.sum, F.lit(1)), earlier_kmh=(F.sum, "speed_kmh"))
        .assign(usual_kmh=F.col("earlier_kmh") / F.col("earlier"))
        .lag(older_kmh="prev_exact_kmh")
    )
    noise_weight = NOISY_INTERVAL_MS / (NOISY_INTERVAL_MS + F.col("prev_elapsed_ms"))
    return history.rows.where(F.col("ts") - F.col("prev_ts") <= TRIP_GAP_MS).select(
        *base_cols,
        "prev_speed_kmh",
        "prev_exact_kmh",
        "usual_kmh",
        F.coalesce("older_kmh", "prev_exact_kmh").alias("older_exact_kmh"),
        (noise_weight * (F.col("prev_exact_kmh") - F.col("usual_kmh"))).alias(
            "shaky_deviation"
        ),
    )


def _mean_squared_error(prediction_col: str) -> Column:
    return F.avg((F.col(prediction_col) - F.col("speed_kmh")) ** 2)
