"""Shared helpers for vector operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_true


def is_finite(vector: Column) -> Column:
    """Return whether the vector is non-null and has no null, NaN or infinite components."""
    return is_true(F.forall(vector, lambda component: F.abs(component) < float("inf")))


def deduplicate_vectors(df: DataFrame, vector: Column) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping the greatest ``vector`` among duplicates."""
    df = df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))
    return (
        df.where(F.isnotnull("vec_id"))
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
