"""Audit the replicas of an archive with Merkle trees (Merkle, 1987).

A file's records are the leaves. Records that start in the same offset range are hashed together in
order, then adjacent ranges are combined level by level up to the root. Because nodes cover fixed
ranges, a missing or corrupt record changes only its ancestors. Replicas are compared from the root
down, descending only into nodes that differ.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.operators.skew import join_lookup
from daybook.storage.scratch import stage


class FixityAudit:
    """Builds and compares Merkle trees for the given ``replicas`` from the output of ``warc.read_records``.

    Rows from other replicas, rows without a file or offset, and extra columns are ignored. Duplicate
    rows count once, a null digest is treated as empty, and a null ``sound`` as false. Empty input
    gives empty results. A task holds at most the records of one ``range_bytes`` range or ``fanout`` nodes.
    """

    def __init__(
        self,
        records: DataFrame,
        replicas: Sequence[str],
        range_bytes: int = 1 << 16,
        fanout: int = 32,
    ):
        if fanout < 2 or range_bytes < 1:
            raise ValueError(
                "a node must span some bytes and have room for two children"
            )
        self.replicas = sorted(set(replicas))
        self._leaves = stage(
            records.filter(
                F.col("replica").isin(self.replicas)
                & F.expr("file IS NOT NULL AND offset >= 0")
            )
            .select(
                "replica",
                "file",
                "offset",
                "length",
                "digest",
                "sound",
                "record_id",
                "target_uri",
            )
            .withColumns(
                {
                    "digest": F.coalesce("digest", F.lit(b"")),
                    "sound": F.expr("sound IS TRUE"),
                }
            )
            .withColumnRenamed("offset", "node")
        )
        # One entry per level from the leaves up: its nodes and the divisor that maps a node id to its parent id.
        self._levels: list[tuple[DataFrame, int]] = []
        nodes = self._leaves
        max_node_id = self._leaves.agg(F.max("node")).first()[0] or 0
        while max_node_id or not self._levels:
            width = fanout if self._levels else range_bytes
            self._levels.append((nodes, width))
            nodes = stage(_hash_parent_nodes(nodes, width, len(self._levels)))
            max_node_id = max_node_id // width
        self._roots = nodes

    def roots(self) -> DataFrame:
        """Return the hex ``root`` hash for each ``file`` and ``replica``, and whether all replicas ``agree``.

        ``root`` is null if the replica lacks the file. ``sound`` is true if all of the file's records in
        that replica pass their integrity checks, which exposes corruption shared by all replicas.
        """
        files = self._compared(self._roots).select(
            "file", F.explode(self._names()).alias("replica"), "agree"
        )
        roots = files.join(self._roots, ["file", "replica"], "left")
        return roots.select(
            "file", "replica", F.lower(F.hex("digest")).alias("root"), "agree", "sound"
        )

    def findings(self) -> DataFrame:
        """Return each replica's ``status`` and record at every ``file`` and ``offset`` where replicas differ.

        The status is ``missing`` if no record starts at the offset, and ``corrupt`` if the record fails its
        integrity checks. Among valid records, the version with the most replicas is ``good`` and the others
        are ``altered``; versions tied for the most replicas are ``disputed``.
        """
        children = self._roots
        for nodes, width in reversed(self._levels):
            parents = stage(
                self._differing(children).withColumnRenamed("node", "parent")
            )
            nodes = nodes.withColumn("parent", F.expr(f"node DIV {width}"))
            children = join_lookup(nodes, parents, parents.columns, "left_semi")

        children = stage(children.distinct())
        mismatch_keys = self._differing(children).withColumn(
            "replica", F.explode(self._names())
        )
        replica_records = mismatch_keys.join(children, mismatch_keys.columns, "left")
        valid_digests = F.collect_list(F.when(F.col("sound"), F.col("digest"))).over(
            Window.partitionBy("file", "node")
        )
        status = """CASE
            WHEN sound IS NULL THEN 'missing'
            WHEN NOT sound THEN 'corrupt'
            WHEN votes < array_max(all_votes) THEN 'altered'
            WHEN votes < size(filter(all_votes, other -> other = votes)) THEN 'disputed'
            ELSE 'good' END AS status"""
        return (
            replica_records.withColumn("versions", valid_digests)
            .withColumn(
                "votes", F.expr("size(filter(versions, other -> other = digest))")
            )
            .withColumn(
                "all_votes",
                F.expr(
                    "transform(versions, one -> size(filter(versions, other -> other = one)))"
                ),
            )
            .selectExpr(
                "file",
                "replica",
                status,
                "node AS offset",
                "length",
                "record_id",
                "target_uri",
            )
        )

    def report(self) -> DataFrame:
        """Return the ``findings`` joined to their ``root`` hashes, plus one row per replica for files without findings.

        Those files have status ``identical``, or ``corrupt`` if all replicas share the same corruption.
        """
        findings = self.findings()
        status = F.expr("coalesce(status, IF(sound, 'identical', 'corrupt'))")
        report = (
            self.roots()
            .join(findings, ["file", "replica"], "left")
            .withColumn("status", status)
        )
        return report.drop("agree", "sound")

    def _names(self) -> Column:
        return F.lit(self.replicas).cast("array<string>")

    def _differing(self, nodes: DataFrame) -> DataFrame:
        return self._compared(nodes).filter("NOT agree").drop("agree")

    def _compared(self, nodes: DataFrame) -> DataFrame:
        in_all_replicas = F.size(F.collect_set("replica")) == len(self.replicas)
        return nodes.groupBy("file", "node").agg(
            (in_all_replicas & (F.size(F.collect_set("digest")) == 1)).alias("agree")
        )


def _hash_parent_nodes(nodes: DataFrame, width: int, level: int) -> DataFrame:
    """Compute each parent's digest from the level number and its children's ids and digests, in order.

    Above the first level, node 0's digest is propagated unchanged if it has no siblings, so that a
    file's root doesn't depend on the tree depth of the longest file.
    """
    children_text = "array_join(transform(children, child -> concat(child.node, ':', hex(child.digest))), ',')"
    is_passthrough = f"{level} > 1 AND size(children) = 1 AND children[0].node = 0"
    digest = f"IF({is_passthrough}, children[0].digest, unhex(sha2(concat('{level};', {children_text}), 256))) AS digest"
    children = F.array_sort(
        F.array_distinct(F.collect_list(F.struct("node", "digest")))
    )
    return (
        nodes.groupBy("replica", "file", F.expr(f"node DIV {width} AS parent"))
        .agg(children.alias("children"), F.every("sound").alias("sound"))
        .selectExpr("replica", "file", "parent AS node", digest, "sound")
    )
