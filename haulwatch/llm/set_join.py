"""Size-aware set similarity join (Deng, Tao and Li, 2018), specialised for connected components.

With elements sorted by ascending frequency, two similar sets share at least two prefix elements.
A *light* set, which has a short prefix, enumerates all pairs of its prefix elements and is joined
to other light sets on those pairs. A *heavy* set would generate too many pairs, so it scans each
element's posting list instead. The boundary between them is chosen to minimise total cost.

A cluster of near-duplicates would make either strategy quadratic, so two exact steps run first.
Sets that differ only in elements unique to them are collapsed into one representative. Each set is
then compared with the pivot (the most central set) of each of its posting lists, which connects a
cluster with a few comparisons per member. The join runs on the lists that still span multiple
components, and generates only cross-component pairs.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.llm.columns import record
from haulwatch.operators.graph import connected_components
from haulwatch.operators.lookup import lookup_join
from haulwatch.sinks.scratch import stage

SUBSET_SIZE = 2
# An enumerated subset is written and shuffled several times, which takes microseconds. A scanned
# posting is only compared, which takes tens of nanoseconds.
SUBSET_COST = 100
# Longer prefixes would generate half a million subsets or more, so they are always heavy.
MAX_LIGHT_PREFIX = 1_000


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return ``ceil(threshold * size)``, a set's minimum overlap with any similar set."""
    scaled = size.cast("bigint") * threshold.numerator + (threshold.denominator - 1)
    return F.call_function("div", scaled, F.lit(threshold.denominator)).cast("int")


def cluster_similar_sets(
    sets: DataFrame, threshold: Fraction, boundary: int | None = None
) -> DataFrame:
    """Label each ``id`` with the smallest id in its ``component``. Isolated sets may be omitted.

    Args:
        sets: ``id`` and ``elements``, an array of distinct bigints. Rows are deduplicated by id.
        threshold: The minimum Jaccard similarity for two sets to be connected.
        boundary: The maximum prefix length of a light set. Defaults to a cost-based choice, and
            never affects the result.
    """
    ranked = _rank_elements(stage(sets.dropDuplicates(["id"])), threshold)
    # Sets with the same size and shared elements ("twins") have the same edges to other sets.
    hashes = (
        F.xxhash64(F.lit(name), "size", "shares").alias(name) for name in ("a", "b")
    )
    ranked = stage(ranked.withColumn("twins", F.struct(*hashes)))
    representatives = stage(ranked.groupBy("twins").agg(F.min("id").alias("id")))
    components = _find_components(
        stage(ranked.join(representatives, "id", "semi")), threshold, boundary
    )

    lookup = representatives.join(components, "id", "left").withColumnRenamed(
        "id", "eldest"
    )
    similar_within_group = _is_similar(
        F.size("shares"), F.col("size"), F.col("size"), threshold
    )
    members = ranked.select("id", "twins", similar_within_group.alias("links_twins"))
    component = F.coalesce("component", F.when(F.col("links_twins"), F.col("eldest")))
    labelled = lookup_join(members, stage(lookup), "twins", ["id"]).withColumn(
        "component", component
    )
    return labelled.select("id", "component").dropna()


def choose_prefix_boundary(prefixes: DataFrame) -> int:
    """Choose the maximum ``prefix`` length for subset enumeration that minimises total join cost.

    ``scanned`` is the number of postings that a set has to scan if it is heavy.
    """
    length = F.size("prefix")
    num_subsets = length.cast("double") * (length - 1) / SUBSET_SIZE
    saving = F.sum(F.col("scanned") - SUBSET_COST * num_subsets)
    savings_by_length = (
        prefixes.where(length <= MAX_LIGHT_PREFIX).groupBy(length).agg(saving)
    )
    boundary = 0
    cumulative_saving = 0.0
    best_saving = 0.0
    for prefix_length, marginal_saving in sorted(savings_by_length.collect()):
        cumulative_saving += marginal_saving
        if cumulative_saving > best_saving:
            boundary = prefix_length
            best_saving = cumulative_saving
    return boundary


def _find_components(
    sets: DataFrame, threshold: Fraction, boundary: int | None
) -> DataFrame:
    def label_components(edges: DataFrame) -> DataFrame:
        return connected_components(edges).select(
            F.col("node").alias("id"), "component"
        )

    with_pivots = _with_pivots(_build_prefix_postings(sets, "centrality"))
    pivot_edges = stage(
        _verify(_candidate_pairs(with_pivots, threshold), sets, threshold)
    )

    labelled = sets.join(stage(label_components(pivot_edges)), "id", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "id"))
    prefixes = stage(
        _cross_component_prefixes(
            stage(_build_prefix_postings(labelled, "component")), threshold
        )
    )
    if boundary is None:
        boundary = choose_prefix_boundary(prefixes)
    matches = _pair_across_components(
        _build_postings_by_size(prefixes, boundary), threshold
    )
    return label_components(
        pivot_edges.unionByName(
            _verify(_candidate_pairs(matches, threshold), sets, threshold)
        )
    )


def _rank_elements(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Collect each set's elements that also occur in other sets into ``shares``, rarest first.

    Elements unique to a set would sort first and never match, so they only shorten the ``prefix``.
    ``needs`` is the number of prefix elements that must also occur in a similar set's prefix.
    """
    element = F.explode("elements").alias("element")
    postings = sets.withColumn("size", F.size("elements")).select("id", "size", element)
    shared = stage(postings.groupBy("element").count().where("count > 1"))
    ranked = F.sort_array(F.collect_list(F.struct("count", "element"))).alias("ranked")
    sets = (
        lookup_join(postings, shared, "element", ["id"], "inner")
        .groupBy("id", "size")
        .agg(ranked)
    )

    overlap = min_overlap(F.col("size"), threshold)
    prefix_length = F.least(F.size("ranked") - overlap + SUBSET_SIZE, F.size("ranked"))
    frequency_sum = F.aggregate(
        F.slice("ranked.count", 1, prefix_length), F.lit(0.0), lambda acc, x: acc + x
    )
    return sets.where(F.size("ranked") >= overlap).select(
        "id",
        "size",
        F.col("ranked.element").alias("shares"),
        prefix_length.alias("prefix"),
        F.least(overlap, F.lit(SUBSET_SIZE)).alias("needs"),
        # A set is central to its cluster if even its rarest elements are frequent.
        (frequency_sum / F.col("size")).cast("float").alias("centrality"),
    )


def _make_posting(
    bucket: Column, reach: Column, worth: int, seeks: Column | bool
) -> Column:
    """Build a set's inverted index entry for the bucket of an element or a subset.

    ``worth`` is the number of shared elements implied by a match in this bucket, and ``reach`` is
    an upper bound on the overlap if they are among the first two shared. ``seeks`` marks the probe
    side: two postings match only if at least one of them probes.
    """
    return record(bucket=bucket, reach=reach, worth=worth, seeks=seeks)


def _build_prefix_postings(sets: DataFrame, extra_column: str) -> DataFrame:
    def make_element_posting(element: Column, index: Column) -> Column:
        max_overlap = F.least(
            F.size("shares"), F.size("shares") - index + SUBSET_SIZE - 1
        )
        return _make_posting(element, max_overlap, 1, True)

    postings = F.transform(F.slice("shares", 1, F.col("prefix")), make_element_posting)
    return sets.select("id", "size", "needs", extra_column, F.inline(postings))


def _build_postings_by_size(prefixes: DataFrame, boundary: int) -> DataFrame:
    """Index all sets by element, with heavy sets probing by element and light sets by subset."""
    is_light = (F.size("prefix") <= boundary) & (F.col("needs") == SUBSET_SIZE)

    def make_subset_posting(first: Column, last: Column) -> Column:
        max_overlap = F.least(first.reach, last.reach)
        return _make_posting(
            F.xxhash64(first.bucket, last.bucket), max_overlap, SUBSET_SIZE, True
        )

    def pair_with_preceding(last: Column, index: Column) -> Column:
        return F.transform(
            F.slice("prefix", 1, index), lambda first: make_subset_posting(first, last)
        )

    elements = F.transform(
        "prefix", lambda entry: _make_posting(entry.bucket, entry.reach, 1, ~is_light)
    )
    subsets = F.when(is_light, F.flatten(F.transform("prefix", pair_with_preceding)))
    postings = F.concat(elements, subsets.otherwise(F.array()))
    return prefixes.select("id", "size", "needs", "component", F.inline(postings))


def _member_struct(*extra_columns: str) -> Column:
    return F.struct("id", "size", "needs", "reach", "seeks", *extra_columns)


def _with_pivots(postings: DataFrame) -> DataFrame:
    """Join each posting to the most central posting in its bucket, aliased as ``other``."""
    pivot = F.max_by(_member_struct(), F.struct("centrality", "id")).alias("other")
    return lookup_join(
        postings,
        stage(postings.groupBy("bucket").agg(pivot)),
        "bucket",
        ["id"],
        "inner",
    )


def _filter_multi_component_buckets(
    postings: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep postings in multi-component buckets, adding each bucket's ``largest`` component.

    ``rivals`` estimates how many of the bucket's postings belong to other components. A posting is
    pruned if its overlap bound (``reach``) is too low even for the bucket's smallest set.
    """
    component_stats = postings.groupBy("bucket", "component").agg(
        F.count("*").alias("members"),
        F.bool_or("seeks").alias("seeks"),
        F.min("size").alias("smallest"),
    )
    bucket_stats = component_stats.groupBy("bucket").agg(
        F.max_by("component", F.struct("members", "component")).alias("largest"),
        F.max("members").alias("insiders"),
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.bool_or("seeks").alias("sought"),
        F.min("smallest").alias("smallest"),
    )
    active_buckets = stage(bucket_stats.where("sought AND outsiders > 0"))
    num_candidates = F.col("outsiders") + F.expr(
        "if(component = largest, 0, insiders - 1)"
    )
    return (
        lookup_join(postings, active_buckets, "bucket", ["id"], "inner")
        .where(_is_similar(F.col("reach"), F.col("size"), F.col("smallest"), threshold))
        .select(*postings.columns, "largest", num_candidates.alias("rivals"))
    )


def _cross_component_prefixes(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Reduce each ``prefix`` to the elements shared with another component, in a global order."""
    prefix = F.sort_array(F.collect_list(F.struct("bucket", "reach"))).alias("prefix")
    by_set = _filter_multi_component_buckets(postings, threshold).groupBy(
        "id", "size", "needs", "component"
    )
    return by_set.agg(prefix, F.sum("rivals").alias("scanned")).where(
        "size(prefix) >= needs"
    )


def _pair_across_components(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each posting with every ``other`` posting in its bucket from a different component.

    At least one side of such a pair is outside the bucket's largest component, so the join never
    has to pair members of that component with each other.
    """
    postings = stage(_filter_multi_component_buckets(postings, threshold))
    outside_largest = postings.where("component != largest")
    outside_largest = outside_largest.select(
        "bucket", _member_struct("component").alias("other")
    )
    matches = lookup_join(postings, outside_largest, "bucket", ["id"], "inner")
    return matches.where("component = largest OR component < other.component")


def _candidate_pairs(matches: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the pairs (``a``, ``b``) that pass the positional and prefix overlap filters."""
    max_overlap = F.least("reach", "other.reach")
    candidates = matches.where(
        (F.col("id") != F.col("other.id"))
        & (F.col("seeks") | F.col("other.seeks"))
        & _is_similar(max_overlap, F.col("size"), F.col("other.size"), threshold)
    )
    id_columns = ("id", "other.id")
    pairs = candidates.groupBy(
        F.least(*id_columns).alias("a"), F.greatest(*id_columns).alias("b")
    )
    has_min_overlap = F.sum("worth") >= F.max(F.greatest("needs", "other.needs"))
    return stage(
        pairs.agg(has_min_overlap.alias("enough")).where("enough").drop("enough")
    )


def _verify(pairs: DataFrame, sets: DataFrame, threshold: Fraction) -> DataFrame:
    def alias_sets(name: str) -> DataFrame:
        return sets.select(
            F.col("id").alias(name), F.struct("size", "shares").alias(f"of_{name}")
        )

    joined = lookup_join(
        lookup_join(pairs, alias_sets("a"), "a", ["b"]), alias_sets("b"), "b", ["a"]
    )
    overlap = F.size(F.array_intersect("of_a.shares", "of_b.shares"))
    meets_threshold = _is_similar(
        overlap, F.col("of_a.size"), F.col("of_b.size"), threshold
    )
    return joined.where(meets_threshold).select("a", "b")


def _is_similar(
    overlap: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    numer = threshold.numerator
    denom = threshold.denominator
    return overlap.cast("bigint") * (numer + denom) >= numer * (
        size.cast("bigint") + other_size
    )
