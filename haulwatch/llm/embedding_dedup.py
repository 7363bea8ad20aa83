"""Clusters near-duplicate embeddings with spherical-cap filters.

Identical vectors are deduplicated first. Each distinct vector is assigned to the filters that it
passes, and the vectors within a filter are compared exactly. The number of filters scales with the
number of vectors, and a skewed filter is split into tiles that are compared by many tasks.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from haulwatch.llm.kernels.caps import ProductCode, list_filters, verify_tile
from haulwatch.llm.tasks import apply_kernel, passing_steps
from haulwatch.llm.vectors import is_finite, deduplicate_vectors
from haulwatch.operators.graph import connected_components
from haulwatch.operators.lookup import lookup_join
from haulwatch.sinks.scratch import stage
from haulwatch.tuning import SHUFFLE_PARTITIONS

VECTORS_PER_FILTER = 16
MIN_FILTERS = 512


def cluster_by_cosine(
    embeddings: DataFrame,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    tile_rows: int = 1_000,
    seed: int = 0,
) -> DataFrame:
    """Cluster rows into connected components by the cosine similarity of ``embedding``.

    Two rows are linked if their similarity is at least ``min_cosine``. Every link is verified in
    double precision, so there are no false positives. A vector that is null, zero or has a null or
    non-finite element is never linked. Shorter vectors are padded with zeros. Rows with a null
    ``vec_id`` are dropped, rows with the same id are deduplicated to their greatest valid vector,
    and other columns are ignored.

    Args:
        recall: The target recall for pairs at exactly ``min_cosine``. More similar pairs have
            higher recall, and identical vectors are always found.
        tile_rows: The approximate number of vectors on each side of a comparison tile.

    Returns:
        For each ``vec_id``: ``n_links`` to other vectors, ``component_id``, the minimum id in its
        connected component, and ``kept``, which is true only for the row with that id.
    """
    if not (0.5 <= min_cosine <= 1 and 0 < recall < 1):
        raise ValueError(
            "min_cosine must lie from 0.5 to 1, and recall between 0 and 1"
        )
    embedding = F.col("embedding")
    is_valid = is_finite(embedding) & F.exists(embedding, lambda x: x != 0)
    with passing_steps(embeddings.sparkSession) as result:
        vectors = deduplicate_vectors(embeddings, F.when(is_valid, embedding))
        vectors = stage(vectors.withColumn("digest", _vector_digest()))
        representatives = stage(
            vectors.where(F.isnotnull("digest"))
            .groupBy("digest")
            .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"))
        )
        dimensions = vectors.agg(
            F.greatest(F.max(F.array_size("vector")), F.lit(2))
        ).first()[0]
        num_filters = max(MIN_FILTERS, representatives.count() // VECTORS_PER_FILTER)
        code = ProductCode.design(dimensions, num_filters, min_cosine, recall, seed)

        distinct = vectors.join(representatives, "vec_id").select(
            "vec_id", "copies", "vector"
        )
        tile_links = _group_into_tiles(distinct, code, tile_rows).applyInArrow(
            lambda tile: verify_tile(tile, dimensions, min_cosine),
            "vec_id bigint, links bigint, root bigint",
        )
        clusters = stage(_resolve_components(representatives, stage(tile_links)))
        component_id = F.coalesce("component_id", "vec_id")
        return result.write_rows(
            lookup_join(vectors.drop("vector"), clusters, "digest", ["vec_id"]).select(
                "vec_id",
                F.zeroifnull("n_links").alias("n_links"),
                component_id.alias("component_id"),
                (component_id == F.col("vec_id")).alias("kept"),
            )
        )


def _vector_digest() -> Column:
    """Return a 128-bit hash of ``vector``, or null if the vector is null."""
    hashes = (F.xxhash64(F.lit(salt), "vector").alias(salt) for salt in ("a", "b"))
    return F.when(F.isnotnull("vector"), F.struct(*hashes))


def _group_into_tiles(
    vectors: DataFrame, code: ProductCode, tile_rows: int
) -> GroupedData:
    """Group vectors by filter, splitting skewed filters into one tile per pair of hash buckets."""
    spark = vectors.sparkSession
    filters = apply_kernel(spark, list_filters, code, F.col("vector"), "array<bigint>")
    decoded = stage(vectors.withColumn("filters", filters))
    postings = decoded.withColumn("filter", F.explode("filters"))
    sizes = postings.groupBy("filter").agg(
        F.ceil(F.count("*") / tile_rows).alias("parts")
    )
    postings = lookup_join(
        postings, stage(sizes.where("parts > 1")), "filter", ["vec_id"]
    )

    num_buckets = F.coalesce("parts", F.lit(1))
    tile_keys = {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    return (
        postings.withColumn("part", F.pmod(F.xxhash64("vec_id"), num_buckets))
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_buckets - 1)))
        .withColumns(tile_keys)
        .drop("parts", "other")
        .repartition(SHUFFLE_PARTITIONS.get(spark), "filter", *tile_keys)
        .groupBy("filter", *tile_keys)
    )


def _resolve_components(representatives: DataFrame, tile_links: DataFrame) -> DataFrame:
    """Return the link count and component id of each distinct vector, keyed by digest."""
    link_counts = tile_links.groupBy("vec_id").agg(F.sum("links").alias("links"))
    edges = (
        tile_links.where("vec_id != root")
        .select("vec_id", "root")
        .distinct()
        .toDF("a", "b")
    )
    components = connected_components(edges).withColumnRenamed("node", "vec_id")
    return (
        representatives.join(link_counts, "vec_id", "left")
        .join(components, "vec_id", "left")
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
