"""Shared helpers for the ML jobs: a time-based train/test split, and model fitting and saving."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions.clock import HOUR_MS, MICROS_PER_MS
from haulwatch.run import Run
from haulwatch.sinks.snapshots import publish_version

HELD_OUT_MICROS = 72 * HOUR_MS * MICROS_PER_MS


def is_held_out(feed: DataFrame) -> Column:
    """Return a predicate for the holdout set: rows that arrived in the feed's last 72 hours."""
    arrival_micros = F.unix_micros("arrived_at")
    max_arrival_micros = feed.agg(F.max(arrival_micros)).first()[0]
    return arrival_micros > F.lit(max_arrival_micros) - HELD_OUT_MICROS


def fit_and_save(
    run: Run, estimator: Estimator, feature_cols: Sequence[str], train_df: DataFrame
) -> PipelineModel:
    """Assemble the feature vector, fit the estimator and publish the model as a new version."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    model = Pipeline(stages=[assembler, estimator]).fit(train_df)
    publish_version(
        run.folder / "model", lambda staging_dir: model.save(staging_dir.path)
    )
    return model
