"""Exact top-k inner product search, using MaxScore within each shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size. Each task
indexes one shard and runs one block of queries. The per-shard results are then merged by query.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from haulwatch.functions import ColumnOrName, as_column
from haulwatch.llm.kernels.max_score import search_shard
from haulwatch.llm.vectors import is_finite, deduplicate_vectors
from haulwatch.sinks.scratch import stage
from haulwatch.tuning import SHUFFLE_PARTITIONS


def quantise(embedding: ColumnOrName, scale: int = 256) -> Column:
    """Convert a dense vector to a map from dimension index to ``floor(scale * component)``.

    The result is null if the vector is null or has a null or non-finite component.
    """
    embedding = as_column(embedding).cast("array<double>")
    entries = F.transform(
        embedding, lambda value, i: F.struct(i, F.floor(scale * value))
    )
    return F.when(is_finite(embedding), F.map_from_entries(entries))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    exclude_self: bool = True,
    postings_per_shard: int = 1_000_000,
    postings_per_block: int = 250_000,
) -> DataFrame:
    """Find the ``k`` candidates with the highest inner product for each query, or all if fewer.

    Both inputs need an integer ``vec_id`` and a ``vector``: a map from term ids to signed integer
    weights, either dense (see :func:`quantise`) or sparse. Missing terms and null weights count as
    0. Rows with a null id or vector are dropped, ids are deduplicated by keeping the greatest
    vector, and other columns are ignored.

    Args:
        exclude_self: Whether to exclude the candidate with the same id as the query.
        postings_per_shard: Approximate number of candidate weights held by each task.
        postings_per_block: Approximate number of query weights held by each task.

    Returns:
        ``query_id``, a one-based ``rank``, ``vec_id`` and ``score``. Ties go to the smaller id.
        Scores are clamped to the 64-bit integer range.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    spark = candidates.sparkSession
    queries = _to_term_lists(queries)
    candidates = _to_term_lists(candidates)
    num_shards = _count_partitions(candidates, postings_per_shard)
    min_blocks = ceil(spark.sparkContext.defaultParallelism / num_shards)
    bucket_counts = {
        "shard": num_shards,
        "block": max(_count_partitions(queries, postings_per_block), min_blocks),
    }

    def partition_and_replicate(
        df: DataFrame, hash_col: str, replica_col: str
    ) -> GroupedData:
        bucket = F.pmod(F.xxhash64("vec_id"), F.lit(bucket_counts[hash_col])).cast(
            "int"
        )
        replica = F.explode(F.sequence(F.lit(0), F.lit(bucket_counts[replica_col] - 1)))
        replicated_df = df.select(
            "*", bucket.alias(hash_col), replica.alias(replica_col)
        )
        # Cost scales with the product of both sides, so AQE must not coalesce partitions by size.
        return replicated_df.repartition(
            SHUFFLE_PARTITIONS.get(spark), *bucket_counts
        ).groupBy(*bucket_counts)

    hits = (
        partition_and_replicate(queries, "block", "shard")
        .cogroup(partition_and_replicate(candidates, "shard", "block"))
        .applyInArrow(
            lambda block, shard: search_shard(block, shard, k, exclude_self),
            "query_id bigint, vec_id bigint, score bigint",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _to_term_lists(df: DataFrame) -> DataFrame:
    entries = F.sort_array(F.map_entries(F.col("vector").cast("map<bigint, bigint>")))
    vectors = deduplicate_vectors(df, entries).where(F.isnotnull("vector"))
    weights = F.transform("vector.value", lambda weight: F.coalesce(weight, F.lit(0)))
    return stage(
        vectors.select("vec_id", "vector.key", weights).toDF(
            "vec_id", "terms", "weights"
        )
    )


def _count_partitions(vectors: DataFrame, postings_per_partition: int) -> int:
    num_postings = vectors.agg(F.sum(F.size("terms") + 1)).first()[0]
    return ceil((num_postings or 1) / postings_per_partition)
