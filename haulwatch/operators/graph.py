"""Iterative join-based graph algorithms. Each pass is materialised to shared scratch storage."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from haulwatch.functions import is_true
from haulwatch.kernels.components import label_components
from haulwatch.kernels.reach import MultiSourceBellmanFord
from haulwatch.operators.lookup import lookup_join
from haulwatch.sinks.scratch import create_scratch_folder, stage
from haulwatch.tuning import SHARED_GRAPH_ROWS, SHUFFLE_PARTITIONS, SMALL_GRAPH_EDGES

HOPS_PER_PASS = 4


def to_directed_edges(edges: DataFrame) -> DataFrame:
    """Expand each undirected edge (``a``, ``b``) to two directed ones (``node``, ``neighbour``)."""
    endpoints = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "neighbour")
    return edges.select("*", endpoints).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges (``a``, ``b``) with its ``component`` and its ``size``.

    A component is identified by its smallest node ID. Uses randomised contraction (Bögeholz, Brand
    and Todor, 2020): each node is relabelled with the lowest-hash node among itself and its
    neighbours, which shrinks any graph by a constant factor per pass.
    """
    max_local_edges = SMALL_GRAPH_EDGES.get(edges.sparkSession)
    edges = stage(edges.select("a", "b"))
    leader_mappings: list[DataFrame] = []
    while edges.count() > max_local_edges:
        leader_mappings.append(stage(_choose_leaders(edges, seed=len(leader_mappings))))
        edges = stage(_contract(edges, leader_mappings[-1]))

    roots = edges.coalesce(1).mapInArrow(label_components, "node bigint, root bigint")
    for leaders in reversed(leader_mappings):
        joined = lookup_join(
            leaders, stage(roots).toDF("leader", "root"), "leader", ["node"]
        )
        roots = joined.select("node", F.coalesce("root", "leader").alias("root"))
    roots = stage(roots)
    components = roots.groupBy("root").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return lookup_join(roots, stage(components), "root", ["node"], "inner").drop("root")


def shortest_distances(
    edges: DataFrame, sources: DataFrame, limit: int | Column
) -> DataFrame:
    """Compute the shortest ``distance`` from every ``source`` to each ``node`` within ``limit``.

    Runs Bellman-Ford for all sources at once. A node is expanded again only if its distance
    decreased in the previous hop, and a source leaves the search once its distances converge.

    Args:
        edges: Undirected edges (``a``, ``b``) with a non-negative integer ``length``. An optional
            ``legs`` array describes the edge as traversed from ``a`` and from ``b``. If present,
            the result lists the legs along each path in ``via``.
        sources: The start nodes, in a ``source`` column. Duplicates are searched once.
        limit: The maximum distance, as a constant or a column of ``sources``. For a column, each
            source uses its largest value.
    """
    directed = to_directed_edges(edges)
    track_paths = "legs" in edges.columns
    agg_exprs = [F.min("length").alias("length")]
    initial_state = {
        "node": F.col("source"),
        "distance": F.lit(0).cast("bigint"),
        "fell": F.lit(True),
    }
    if track_paths:
        directed = to_directed_edges(edges.withColumn("start", F.col("a")))
        leg = F.col("legs")[(F.col("node") != F.col("start")).cast("int")]
        agg_exprs.append(F.min_by(leg, F.struct("length", leg)).alias("leg"))
        initial_state["via"] = F.array().cast(edges.schema["legs"].dataType)
    shortest_edges = directed.groupBy("node", "neighbour").agg(*agg_exprs)
    # Add a self-loop per node so each hop keeps the known distances and reads its input only once.
    self_loops = directed.select("node").distinct()
    adjacency = shortest_edges.unionByName(self_loops, allowMissingColumns=True)
    distances = (
        sources.groupBy("source")
        .agg(F.max(F.lit(limit)).alias("limit"))
        .withColumns(initial_state)
    )
    with create_scratch_folder(edges.sparkSession) as scratch:
        adjacency = (scratch / "steps").write_rows(
            adjacency.withColumnRenamed("node", "origin")
        )
        converged: list[DataFrame] = []
        while True:
            for _ in range(HOPS_PER_PASS):
                distances = _relax_edges(distances, adjacency, track_paths)
            distances = (scratch / f"pass-{len(converged)}").write_rows(distances)
            if distances.where("fell").isEmpty():
                return stage(
                    reduce(DataFrame.unionByName, converged, distances).drop(
                        "fell", "limit"
                    )
                )
            active_sources = distances.where("fell").select("source").distinct()
            converged.append(distances.join(active_sources, "source", "anti"))
            distances = distances.join(active_sources, "source", "semi")


def distances_to_groups(
    edges: DataFrame, sources: DataFrame, members: DataFrame, limit: int
) -> DataFrame:
    """Compute the ``distance`` from every ``source`` to each reachable ``group``'s nearest node.

    Near a hub, sources reach far more nodes than groups. To avoid shuffling (source, node) pairs,
    a small enough graph is sent to every task and the sources are partitioned across tasks. Larger
    graphs fall back to the join-based search, which gives the same result.

    Args:
        edges: Undirected edges (``a``, ``b``) with a non-negative integer ``length``.
        sources: The start nodes, in a ``source`` column. Duplicates are searched once.
        members: Group membership (``node``, ``group``). All IDs are ``bigint``.
        limit: The maximum distance to search, inclusive.
    """
    spark = edges.sparkSession
    edges = stage(edges)
    members = stage(members.select("node", "group").distinct())
    if 2 * edges.count() + members.count() > SHARED_GRAPH_ROWS.get(spark):
        distances = shortest_distances(edges, sources, limit)
        member_distances = lookup_join(distances, members, "node", ["source"], "inner")
        return member_distances.groupBy("source", "group").agg(
            F.min("distance").alias("distance")
        )
    adjacency = (
        to_directed_edges(edges)
        .groupBy("node", "neighbour")
        .agg(F.min("length").alias("length"))
    )
    search = MultiSourceBellmanFord(adjacency.toArrow(), members.toArrow(), limit)
    partitioned = sources.select("source").repartition(
        SHUFFLE_PARTITIONS.get(spark), "source"
    )
    return partitioned.distinct().mapInArrow(
        search, "source bigint, group bigint, distance bigint"
    )


def chain_members(links: DataFrame, most_links: int) -> list[int]:
    """Collect the nodes of the chains that start where ``on_chain`` is true, by pointer jumping.

    ``links`` maps each ``node`` to its ``next`` node, or null. Each pass doubles both the jump
    distance and the visited part of each chain, which has at most ``most_links`` links. The result
    is collected to the driver, so it must be small.
    """
    with create_scratch_folder(links.sparkSession) as scratch:
        links = (scratch / "links").write_rows(links.select("node", "next", "on_chain"))
        for iteration in range(most_links.bit_length()):
            reached = (
                links.where("on_chain").select(F.col("next").alias("reached")).dropna()
            )
            successors = links.select(
                F.col("node").alias("next"), F.col("next").alias("beyond")
            )
            updated_links = (
                links.join(successors, "next", "left")
                .join(reached, F.col("node") == F.col("reached"), "left")
                .select(
                    "node",
                    F.col("beyond").alias("next"),
                    (F.col("on_chain") | F.isnotnull("reached")).alias("on_chain"),
                )
            )
            links = (scratch / f"pass-{iteration}").write_rows(updated_links)
        return [row.node for row in links.where("on_chain").select("node").collect()]


def _relax_edges(
    distances: DataFrame, adjacency: DataFrame, track_paths: bool
) -> DataFrame:
    new_dist = F.col("distance") + F.zeroifnull("length")
    old_dist = F.min(F.when(F.isnull("neighbour"), F.col("distance")))
    agg_exprs = [
        F.min(new_dist).alias("distance"),
        (~is_true(F.min(new_dist) == old_dist)).alias("fell"),
    ]
    if track_paths:
        path = F.when(F.isnull("neighbour"), F.col("via")).otherwise(
            F.concat("via", F.array("leg"))
        )
        agg_exprs.append(
            F.min_by(path, F.struct(new_dist, F.size(path), path)).alias("via")
        )
    return (
        distances.join(
            adjacency, (F.col("node") == F.col("origin")) & F.col("fell"), "left"
        )
        .where(new_dist <= F.col("limit"))
        .groupBy("source", "limit", F.coalesce("neighbour", "node").alias("node"))
        .agg(*agg_exprs)
    )


def _choose_leaders(edges: DataFrame, seed: int) -> DataFrame:
    candidates = to_directed_edges(edges).select(
        "node", F.explode(F.array("node", "neighbour")).alias("near")
    )
    leader = F.min_by("near", F.xxhash64("near", F.lit(seed)))
    return candidates.groupBy("node").agg(leader.alias("leader"))


def _contract(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabelled = lookup_join(edges, leaders.toDF("a", "new_a"), "a", ["b"])
    relabelled = lookup_join(relabelled, leaders.toDF("b", "new_b"), "b", ["a"])
    return (
        relabelled.where(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
