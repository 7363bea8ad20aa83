"""Lookup joins that handle skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulwatch.sinks.scratch import cached
from haulwatch.tuning import SHUFFLE_PARTITIONS

# All three are counts of sampled rows. A key is hot once it holds 1/4 of an average task's rows,
# and gets one salt per 1/16 of a task's rows. That is at most 4 hot keys and about 16 salts per
# task.
SAMPLES_PER_TASK = 256
HOT_KEY_MIN_SAMPLES = 64
SAMPLES_PER_SALT = 16


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    salt_cols: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Run ``df.join(lookup_df, on, how)`` with skew handling, for a left, inner, semi or anti join.

    A lookup table within Spark's broadcast threshold is broadcast. Otherwise ``df`` is sampled to
    find hot keys, their rows are salted, and the matching lookup rows are replicated once per
    salt. Sampling affects only the partitioning, never the result.

    Args:
        salt_cols: Columns hashed to compute the salt. They should vary among rows with one key.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hot_keys = None if is_broadcastable(lookup_df) else _find_hot_keys(df, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)

    def add_salt_counts(side: DataFrame) -> DataFrame:
        return side.join(
            F.broadcast(hot_keys), F.xxhash64(*join_keys) == F.col("_hot"), "left"
        ).drop("_hot")

    num_salts = F.coalesce("_salts", F.lit(1))
    salted = add_salt_counts(df).withColumn(
        "_salts", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated = add_salt_counts(lookup_df).withColumn(
        "_salts", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*join_keys, "_salts"], how).drop("_salts")


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _find_hot_keys(df: DataFrame, join_keys: Sequence[str]) -> DataFrame | None:
    """Return the hash and salt count of each hot key, or None if there are no hot keys."""
    spark = df.sparkSession
    with cached(df.select(F.xxhash64(*join_keys).alias("_hot"))) as key_hashes:
        fraction = (
            SAMPLES_PER_TASK
            * SHUFFLE_PARTITIONS.get(spark)
            / max(key_hashes.count(), 1)
        )
        counts = key_hashes.sample(min(1.0, fraction), seed=1).groupBy("_hot").count()
        hot_keys = counts.where(F.col("count") >= HOT_KEY_MIN_SAMPLES)
        num_salts = F.ceil(F.col("count") / SAMPLES_PER_SALT)
        salt_counts = hot_keys.select("_hot", num_salts.alias("_salts")).toArrow()
    return spark.createDataFrame(salt_counts) if salt_counts.num_rows else None
