"""Graph analytics on postings, with edges directed from the debited to the credited account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.money import total
from daybook.operators import graph
from daybook.operators.sets import find_new_rows
from daybook.operators.skew import join_lookup
from daybook.plans.legs import posted_accounts
from daybook.storage.scratch import checkpoint, stage

_EDGE_COLUMNS = ("debet_account_rk AS src", "credit_account_rk AS dst")


def find_account_clusters(postings: DataFrame) -> DataFrame:
    """Cluster accounts connected by recurring postings in both directions.

    Two accounts share an edge if each paid the other on at least two distinct days. A cluster is
    a connected component, identified by its smallest account key.
    """

    def multiple_days_sql(direction: str) -> str:
        date_sql = f"IF({direction}, oper_date, NULL)"
        return f"min({date_sql}) < max({date_sql})"

    edges = stage(
        postings.filter("debet_account_rk <> credit_account_rk")
        .selectExpr(
            "least(debet_account_rk, credit_account_rk) AS src",
            "greatest(debet_account_rk, credit_account_rk) AS dst",
            "debet_account_rk < credit_account_rk AS forward",
            "oper_date",
        )
        .groupBy("src", "dst")
        .agg(
            F.expr(
                f"{multiple_days_sql('forward')} AND {multiple_days_sql('NOT forward')} AS regular"
            )
        )
        .filter("regular")
        .drop("regular")
    )
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS node").groupBy("node").count()
    )
    members = checkpoint(graph.connected_components(edges).join(degrees, "node"))
    clusters = members.groupBy("component").agg(
        F.min("node").alias("least"), F.count("*").alias("size")
    )
    clustered_accounts = join_lookup(
        members, clusters, ["component"]
    ).withColumnRenamed("node", "account_rk")
    return (
        posted_accounts(postings)
        .join(clustered_accounts, "account_rk", "left")
        .selectExpr(
            "account_rk",
            "coalesce(least, account_rk) AS cluster_id",
            "coalesce(size, 1) AS cluster_size",
            "coalesce(count, 0) AS links",
        )
    )


def compute_pagerank(
    postings: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute each account's PageRank, with edges weighted by posting count."""
    edges = (
        postings.selectExpr(*_EDGE_COLUMNS)
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    return graph.pagerank(stage(edges), iterations, damping).withColumnRenamed(
        "node", "account_rk"
    )


def trace_unknown_funds(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Find known accounts reachable by funds from unknown ones, with the earliest arrival date and hop count."""
    edges = _filter_transfers(postings).selectExpr(*_EDGE_COLUMNS, "oper_date AS day")
    known_nodes = accounts.selectExpr("account_rk AS node")
    unknown_nodes = stage(find_new_rows(edges, known_nodes.toDF("src")))
    first_hop = (
        join_lookup(edges, unknown_nodes, ["src"], "left_semi")
        .groupBy("dst")
        .agg(F.min("day").alias("day"))
    )
    seeds = first_hop.selectExpr("dst AS node", "day", "1 AS hops")
    # Unknown accounts can be filtered out last: a path through one never improves on the path starting there.
    reachable = graph.earliest_arrivals(edges, seeds).join(
        known_nodes, "node", "left_semi"
    )
    return reachable.selectExpr("node AS account_rk", "day AS first_reached", "hops")


def circular_flows(postings: DataFrame) -> DataFrame:
    """Find same-day transfer cycles across three accounts, which inflate turnover.

    Each cycle is returned once, starting from its smallest account key.
    """
    edges = (
        _filter_transfers(postings)
        .groupBy("oper_date", *map(F.expr, _EDGE_COLUMNS))
        .agg(total("debet_amount", "weight"))
    )
    rotated_cycle_sql = "slice(concat(ring, ring), int(array_position(ring.node, array_min(ring.node))), 3) AS ring"
    return (
        graph.directed_triangles(stage(edges), within="oper_date")
        .selectExpr("oper_date", rotated_cycle_sql)
        .selectExpr(
            "oper_date",
            *(
                f"ring[{index}].node AS account_{suffix}"
                for index, suffix in enumerate("abc")
            ),
            *(
                f"ring[{index}].weight AS amount_{suffix}"
                for index, suffix in enumerate(["ab", "bc", "ca"])
            ),
        )
    )


def _filter_transfers(postings: DataFrame) -> DataFrame:
    """Keep postings with a positive debit amount between two different accounts."""
    return postings.filter("debet_amount > 0 AND debet_account_rk <> credit_account_rk")
