"""Graph algorithms over edge tables with ``src`` and ``dst`` columns.

Any node may be a hot key with a large share of the edges. Per-node sums and minima are partially
aggregated before the shuffle, and edge-to-node joins salt the hot keys. Edges are read several
times, so stage them before passing them in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.operators.dealing import deal, required_task_count
from daybook.operators.sets import union_by_name
from daybook.operators.skew import (
    MAX_PUSHED_KEYS,
    HotKeys,
    Lookup,
    SemiJoinFilter,
    join_lookup,
)
from daybook.storage.scratch import checkpoint, stage

_ITERATIONS_PER_CHECKPOINT = 5

# Prune edges to visited nodes once there is at least one newly reached node per this many edges.
_EDGES_PER_PRUNED_NODE = 50


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for each ``node`` of an undirected graph without self-loops.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node picks the member of its
    neighbourhood with the smallest hash as its leader, and the graph of leaders is contracted again.
    The graph shrinks geometrically, so even a long chain needs few iterations.
    """
    contractions = []
    while size := 2 * edges.count():
        endpoints = "inline(array(struct(src AS node, dst AS other), struct(dst AS node, src AS other)))"
        leaders = stage(
            edges.selectExpr(endpoints)
            .selectExpr("node", "explode(array(node, other)) AS member")
            .groupBy("node")
            .agg(
                F.min_by(
                    "member", F.xxhash64(F.lit(len(contractions)), "member")
                ).alias("leader")
            )
        )
        contractions.append((leaders, size))
        edges = stage(
            _join_endpoints(edges, leaders, size)
            .filter("src_leader <> dst_leader")
            .selectExpr(
                "least(src_leader, dst_leader) AS src",
                "greatest(src_leader, dst_leader) AS dst",
            )
            .distinct()
        )

    # Propagate labels in reverse: use the leader's label, or the leader itself if it had no edges left.
    labels = edges.selectExpr("src AS node", "dst AS component").limit(0)
    for leaders, size in reversed(contractions):
        labels = join_lookup(
            leaders, labels.withColumnRenamed("node", "leader"), ["leader"], size=size
        )
        labels = labels.selectExpr("node", "coalesce(component, leader) AS component")
    return labels


def pagerank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``.

    Edges must be unique and have a ``weight``. Self-loops only add their node to the graph.

    Any score not sent along edges (all of it, for a dangling node) is redistributed uniformly.
    It is routed through a virtual pool node instead of a separate aggregation, so each iteration
    is a single join with a fixed transition matrix and several iterations fit in one query plan.
    """
    endpoints = "inline(array(struct(src AS node, IF(src = dst, 0, weight) AS sent), struct(dst AS node, 0 AS sent)))"
    nodes = checkpoint(
        edges.selectExpr(endpoints).groupBy("node").agg(F.sum("sent").alias("sent"))
    )
    size = nodes.count()
    matrix = stage(_transition_probabilities(edges, nodes, size, damping))

    hot_keys = HotKeys(matrix, ["node", "is_pool"])
    # The pool node's transition probabilities give a uniform initial score.
    scores = matrix.filter("is_pool").selectExpr(
        "dst AS node", "to_pool AS is_pool", "share AS score"
    )
    for iteration in range(iterations):
        if iteration and iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            scores = checkpoint(scores)
        scores = (
            hot_keys.shuffle_join(
                matrix, Lookup(scores.hint("shuffle_hash"), size + 1, "inner")
            )
            .selectExpr(
                "dst AS node", "to_pool AS is_pool", "score * share AS received"
            )
            .groupBy("node", "is_pool")
            .agg(F.sum("received").alias("score"))
        )
    return scores.filter("NOT is_pool").drop("is_pool")


def _transition_probabilities(
    edges: DataFrame, nodes: DataFrame, size: int, damping: float
) -> DataFrame:
    """Build the transition matrix, including the pool node, with probabilities in ``share``."""
    edge_transitions = _join_endpoints(
        edges.filter("src <> dst"), nodes, size
    ).selectExpr(
        "src AS node",
        "false AS is_pool",
        "dst",
        f"{damping}D * weight / src_sent AS share",
        "dst_sent",
    )
    from_pool = nodes.selectExpr(
        "0L AS node",
        "true AS is_pool",
        "node AS dst",
        f"1D / {max(size, 1)} AS share",
        "sent AS dst_sent",
    )
    to_nodes = union_by_name([edge_transitions, from_pool])
    # Each transition to a node also credits the pool with the fraction that node won't send along edges.
    teleport_share = F.expr(
        f"sum(share * IF(dst_sent = 0, 1, 1 - {damping}D)) AS share"
    )
    to_pool = (
        to_nodes.groupBy("node", "is_pool")
        .agg(teleport_share)
        .selectExpr("*", "0L AS dst", "true AS to_pool")
    )
    return union_by_name(
        [to_nodes.drop("dst_sent").selectExpr("*", "false AS to_pool"), to_pool]
    )


def earliest_arrivals(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Run a temporal breadth-first search from ``seeds``, which have ``node``, ``day`` and ``hops``.

    An edge can be traversed on its ``day`` if its source was reached by then. For each reachable
    node, the result has the earliest ``day`` and, independently, the fewest ``hops``.

    Each iteration adds one hop and stages only its frontier, the nodes whose arrival day improved.
    Edges are sorted by source, so a small frontier scans few of them. Edges that cannot improve a
    visited node are pruned periodically, after which those nodes need not be checked again.
    """
    tasks = required_task_count(edges.sparkSession, edges.count())
    # Include the input partition ID in the key so that even duplicates of one edge are spread across tasks.
    edges = edges.selectExpr(
        "src AS node", "dst", "day AS edge_day", "spark_partition_id() AS part"
    )
    edges = deal(edges, ["node", "dst", "part"], tasks, in_ranges=True)
    edges = stage(edges.distinct().drop("part").sortWithinPartitions("node"))
    hot_keys = HotKeys(edges, ["node"])
    edge_count = edges.count()
    frontier = stage(seeds.select("node", "day", "hops"))
    settled, recent, recent_size = [], [frontier], 0
    while (source_filter := SemiJoinFilter(frontier, "node")).size:
        recent_size += source_filter.size
        if (
            recent_size > MAX_PUSHED_KEYS
            and recent_size * _EDGES_PER_PRUNED_NODE >= edge_count
        ):
            edges = _prune_visited_edges(edges, union_by_name(recent), recent_size)
            settled = settled + recent
            recent = [frontier.limit(0)]
            recent_size = 0
            edge_count = edges.count()
        elif len(recent) > _ITERATIONS_PER_CHECKPOINT:
            recent = [stage(_merge_frontiers(recent))]
        frontier_lookup = Lookup(
            frontier, source_filter.size, "inner", F.expr("edge_day >= day")
        )
        traversed = hot_keys.join(source_filter.pushed_into(edges), frontier_lookup)
        candidates = traversed.selectExpr(
            "dst AS node", "edge_day AS new_day", "hops + 1 AS new_hops"
        )
        frontier = stage(
            union_by_name([candidates, *recent])
            .groupBy("node")
            .agg(
                F.min("new_day").alias("day"),
                F.min("new_hops").alias("hops"),
                F.min("day").alias("before"),
            )
            .filter("day < before OR before IS NULL")
            .drop("before")
        )
        recent.append(frontier)
    return _merge_frontiers(settled + recent)


def _prune_visited_edges(edges: DataFrame, visited: DataFrame, size: int) -> DataFrame:
    """Drop edges whose destination was reached on or before the edge's day."""
    visited = visited.selectExpr("node AS dst", "day AS reached_on")
    remaining = join_lookup(
        edges,
        visited,
        ["dst"],
        "left_anti",
        size=size,
        where=F.expr("reached_on <= edge_day"),
    )
    return stage(remaining.sortWithinPartitions("node"))


def _merge_frontiers(frontiers: list[DataFrame]) -> DataFrame:
    return (
        union_by_name(frontiers)
        .groupBy("node")
        .agg(F.min("day").alias("day"), F.min("hops").alias("hops"))
    )


def directed_triangles(edges: DataFrame, within: str) -> DataFrame:
    """Return one row per directed 3-cycle whose edges have the same value in the ``within`` column.

    Edges must be unique, have a ``weight`` and contain no self-loops. ``ring`` holds a cycle's
    three edges in order, each as its source ``node`` and its weight.

    Nodes are ranked by degree, and each adjacency list contains only higher-ranked neighbours.
    A list has at most sqrt(2 * edge count) entries and is nearly empty for a high-degree node.
    A cycle is found at the edge opposite its highest-ranked node by intersecting two lists, so
    paths through high-degree nodes are never enumerated.
    """
    # Only nodes with both incoming and outgoing edges can be on a cycle, which rules out most edges.
    degrees = checkpoint(
        edges.selectExpr(within, "stack(2, src, true, dst, false) AS (node, sends)")
        .groupBy(within, "node")
        .agg(F.expr("IF(any(sends) AND any(NOT sends), count(*), NULL) AS degree"))
        .filter("degree IS NOT NULL")
    )
    is_upward = "src_degree < dst_degree OR (src_degree = dst_degree AND src < dst) AS is_upward"
    edges = stage(
        _join_endpoints(edges, degrees, degrees.count(), within).selectExpr(
            *edges.columns, is_upward
        )
    )
    size = edges.count()
    adjacency = checkpoint(
        edges.groupBy(
            within, F.expr("IF(is_upward, src, dst) AS node"), "is_upward"
        ).agg(
            F.expr(
                "map_from_entries(collect_list(struct(IF(is_upward, dst, src), weight))) AS weights"
            )
        )
    )
    outgoing = adjacency.filter("is_upward").selectExpr(
        within, "node AS dst", "weights AS onward"
    )
    incoming = adjacency.filter("NOT is_upward").selectExpr(
        within, "node AS src", "weights AS back"
    )
    joined = edges
    for endpoint, neighbours in (("dst", outgoing), ("src", incoming)):
        joined = HotKeys(edges, [within, endpoint]).join(
            joined, Lookup(neighbours, size, "inner")
        )
    third_node_expr = (
        "explode(array_intersect(map_keys(onward), map_keys(back))) AS third"
    )
    cycle_expr = """array(struct(src AS node, weight),
                    struct(dst AS node, onward[third] AS weight),
                    struct(third AS node, back[third] AS weight)) AS ring"""
    return joined.selectExpr("*", third_node_expr).selectExpr(within, cycle_expr)


def _join_endpoints(
    edges: DataFrame, nodes: DataFrame, size: int, *extra_keys: str
) -> DataFrame:
    """Inner join both endpoints to at most ``size`` nodes, prefixing node columns with ``src_`` and ``dst_``."""
    attrs = [name for name in nodes.columns if name not in ("node", *extra_keys)]
    joined = edges
    for side in ("src", "dst"):
        endpoints = nodes.selectExpr(
            *extra_keys,
            f"node AS {side}",
            *(f"{name} AS {side}_{name}" for name in attrs),
        )
        joined = HotKeys(edges, [*extra_keys, side]).join(
            joined, Lookup(endpoints, size, "inner")
        )
    return joined
