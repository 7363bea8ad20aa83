"""Tests that lookup joins on a skewed key match a plain join and keep partitions balanced."""

import pytest
from pyspark.sql import functions as F

from haulwatch.operators.lookup import is_broadcastable, lookup_join
from haulwatch.session import fork_session
from tests.support.tables import collect_sorted_tuples

TASKS = 16


@pytest.fixture(scope="module")
def no_broadcasts(spark):
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(TASKS),
    }
    return fork_session(spark, options)


def skewed_tables(spark):
    """Return a skewed DataFrame (1/3 key 7, 1/6 null keys) and a lookup table of the odd keys."""
    join_key = F.when(F.col("id") % 3 == 0, 7).when(
        F.col("id") % 6 != 1, F.col("id") % 1000
    )
    lookup_df = spark.range(1, 1000, 2).select(
        F.col("id").alias("key"), (-F.col("id")).alias("value")
    )
    return spark.range(12_000).withColumn("key", join_key), lookup_df


@pytest.mark.side_by_side
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(no_broadcasts, how):
    df, lookup_df = skewed_tables(no_broadcasts)
    assert collect_sorted_tuples(
        lookup_join(df, lookup_df, "key", ["id"], how)
    ) == collect_sorted_tuples(df.join(lookup_df, "key", how))


def test_lookup_join_keeps_partitions_below_twice_mean_size(no_broadcasts):
    df, lookup_df = skewed_tables(no_broadcasts)

    def get_max_partition_size(joined_df):
        return max(
            collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        )[0]

    mean_partition_size = df.count() / TASKS
    assert (
        get_max_partition_size(df.join(lookup_df, "key", "left"))
        > 5 * mean_partition_size
    )
    assert (
        get_max_partition_size(lookup_join(df, lookup_df, "key", ["id"]))
        < 2 * mean_partition_size
    )


def test_is_broadcastable_respects_broadcast_threshold(spark, no_broadcasts):
    assert is_broadcastable(spark.range(100))
    assert not is_broadcastable(spark.range(10**9))
    assert not is_broadcastable(no_broadcasts.range(100))
