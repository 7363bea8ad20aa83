"""Clusters documents with an exact Jaccard similarity join on word shingles.

Identical sets are deduplicated, and sets with too many unique shingles to match are pruned.
The remaining candidates go through a size-aware join; see :mod:`haulwatch.llm.set_join`.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulwatch.llm.columns import pack_columns
from haulwatch.llm.kernels.shingles import shingle_texts
from haulwatch.llm.set_join import min_overlap, cluster_similar_sets
from haulwatch.llm.tasks import apply_kernel, passing_steps
from haulwatch.operators.lookup import lookup_join
from haulwatch.sinks.scratch import stage

# The prefix filter checks this fraction of each set beyond the part that a matching set may lack.
SCREEN_MARGIN = Fraction(1, 10)
# About 50 MB in memory. Above this, the texts are joined to the ids with a shuffle.
MAX_BROADCAST_IDS = 1_000_000


def cluster_by_jaccard(
    documents: DataFrame, min_similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Two documents are linked if their similarity is at least ``min_similarity``. Text is split on
    ASCII whitespace, and only A to Z are lowercased. A ``text`` with fewer than ``width`` words is
    one shingle. A null or blank text has an empty set and is never linked. Shingles are compared
    by 64-bit hashes, and the join on those hashes is exact.

    Rows with a null ``doc_id`` are dropped. Rows with the same id are deduplicated to the text
    with the most shingles. Other columns are ignored.

    Returns:
        For each ``doc_id``: ``n_shingles`` and ``component_id``, the minimum id in its component.
    """
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "min_similarity must be above 0 and at most 1, and width at least 1"
        )
    texts = documents.select(F.col("doc_id").cast("bigint"), "text").where(
        F.isnotnull("doc_id")
    )
    with passing_steps(documents.sparkSession) as result:
        prefixes = stage(_shingle(texts, width, float(1 - threshold + SCREEN_MARGIN)))
        largest_set = F.max(F.struct("size", "digest")).alias("set")
        doc_stats = prefixes.groupBy("doc_id").agg(
            largest_set, F.count("*").alias("rows")
        )
        doc_stats = stage(doc_stats.select("doc_id", "set.*", "rows"))
        representatives = stage(
            doc_stats.where("size > 0")
            .groupBy("digest")
            .agg(F.min("doc_id").alias("doc_id"))
        )

        candidates = stage(
            representatives.join(
                _filter_by_prefix_overlap(prefixes, doc_stats, threshold),
                "doc_id",
                "semi",
            )
        )
        components = cluster_similar_sets(
            _build_full_shingle_sets(texts, candidates, width), threshold
        )

        clusters = representatives.join(
            components.withColumnRenamed("id", "doc_id"), "doc_id", "left"
        )
        clusters = stage(
            clusters.select(
                "digest", F.coalesce("component", "doc_id").alias("component")
            )
        )
        return result.write_rows(
            lookup_join(doc_stats, clusters, "digest", ["doc_id"]).select(
                "doc_id",
                F.col("size").cast("bigint").alias("n_shingles"),
                F.coalesce("component", "doc_id").alias("component_id"),
            )
        )


def drop_near_duplicates(
    documents: DataFrame, min_similarity: float = 0.8, width: int = 5
) -> DataFrame:
    """Return the row with the minimum id in each :func:`cluster_by_jaccard` cluster, unchanged.

    If several rows have that id, one with the longest text is kept.
    """
    clusters = cluster_by_jaccard(documents, min_similarity, width)
    packed = pack_columns(documents, doc_id=F.col("doc_id"))
    representatives = packed.join(
        clusters.where("doc_id = component_id"), "doc_id", "semi"
    )
    window = Window.partitionBy("doc_id").orderBy(
        F.desc(F.length("row.text")), F.hash("row.text")
    )
    return (
        representatives.withColumn("turn", F.row_number().over(window))
        .where("turn = 1")
        .select("row.*")
    )


def _shingle(texts: DataFrame, width: int, prefix_fraction: float) -> DataFrame:
    shingled = apply_kernel(
        texts.sparkSession,
        shingle_texts,
        (width, prefix_fraction),
        F.col("text").cast("binary"),
        "size int, digest binary, shingles array<bigint>",
    )
    return texts.withColumn("set", shingled).select(
        *texts.drop("text").columns, "set.*"
    )


def _filter_by_prefix_overlap(
    prefixes: DataFrame, doc_stats: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the documents that share enough prefix shingles to be join candidates.

    A set's prefix is as many of its smallest shingles as a matching set may lack, plus a margin.
    The prefixes of two matching sets overlap by at least the smaller margin, so a set is pruned if
    too many of its prefix shingles occur in no other prefix. This takes two counts and no self-join.
    """

    def margin(size: Column) -> Column:
        return min_overlap(size, min(SCREEN_MARGIN, threshold))

    size = F.col("size")
    min_match_size = min_overlap(size, threshold)
    prefix_size = size - min_match_size + margin(size)
    postings = prefixes.select(
        "doc_id", F.explode(F.slice("shingles", 1, prefix_size)).alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(F.min("doc_id"), F.count("*"))
    singletons = shingle_counts.toDF("shingle", "doc_id", "holders").where(
        "holders = 1"
    )
    singletons = singletons.groupBy("doc_id").agg(F.count("*").alias("alone"))
    has_min_overlap = prefix_size - F.zeroifnull("alone") >= margin(min_match_size)
    # Counts for an id with several rows span several sets, so they cannot be used for pruning.
    return doc_stats.join(singletons, "doc_id", "left").where(
        has_min_overlap | (F.col("rows") > 1)
    )


def _build_full_shingle_sets(
    texts: DataFrame, candidates: DataFrame, width: int
) -> DataFrame:
    candidate_keys = candidates.select("doc_id", F.xxhash64("digest").alias("wanted"))
    if candidates.count() <= MAX_BROADCAST_IDS:
        candidate_keys = F.broadcast(candidate_keys)
    sets = _shingle(texts.join(candidate_keys, "doc_id"), width, 1.0)
    sets = sets.where(F.xxhash64("digest") == F.col("wanted"))
    return sets.select(F.col("doc_id").alias("id"), F.col("shingles").alias("elements"))
