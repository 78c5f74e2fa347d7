"""Approximate nearest neighbour search over balanced posting lists, based on SPANN (Chen et al., 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to several lists. A query looks up centroids in an in-memory graph and probes the lists
within a distance ratio of the nearest. Lists are concatenated and split into equal-sized blocks,
each scanned by one task, so even a skewed list with a third of all rows is spread across tasks.
A block is shuffled only if a query probes it, and replicated only as much as its query load requires.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import lengths_to_offsets, concat_ranges
from daybook.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    iter_chunks,
    find_nearest,
    squared_distances,
)
from daybook.llm.tasks import share
from daybook.operators.skew import join_lookup
from daybook.storage.scratch import stage

_NEIGHBOURS_SCHEMA = "query_id long, rank int, vec_id long, score double"
_PROBES_SCHEMA = "array<struct<block: long, lists: array<long>>>"
_SAMPLES_PER_LIST = 16
_CALIBRATION_QUERIES = 400
_QUERY_BATCH_SIZE = 256

# Multipliers for the probe distance ratio, tried in order until the graph search reaches the target recall.
_PROBE_RATIOS = (1, 1.01, 1.02, 1.05, 1.1, 1.2, 1.5, 2, 4, 16)


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building and searching an index.

    Centroids are fitted on at most ``sample_size`` distinct vectors, the only ones collected to the
    driver. There is one centroid per ``list_size`` rows, capped at 1/16 of the sample; past that cap
    the lists grow instead. A vector is assigned to up to ``replicas`` lists whose centroids are within
    ``replica_ratio`` times the distance to its nearest. The probe distance ratio is increased until
    the graph search reaches ``target_recall`` on the sample. Each task processes about ``block_rows``
    postings and at most roughly as many queries.
    """

    sample_size: int = 20_000
    list_size: int = 48
    replicas: int = 4
    replica_ratio: float = 1.1
    min_lists: int = 16
    target_recall: float = 0.97
    block_rows: int = 8192


class VectorIndex:
    """A Euclidean distance index over the valid rows of ``vectors`` (``vec_id``, ``embedding``).

    A row is skipped if its id is null, or if its vector is null, empty or all zeros, has a null or
    non-finite component, or differs from the most common dimension. An index may be empty. Other
    columns are ignored.
    """

    def __init__(
        self, vectors: DataFrame, settings: IndexSettings = IndexSettings()
    ) -> None:
        self.settings = settings
        vectors = _filter_valid_vectors(vectors)
        dimension_counts = vectors.groupBy(F.size("embedding").alias("length")).count()
        self.dimension, self.size = dimension_counts.orderBy(
            F.desc("count"), "length"
        ).first() or (0, 0)
        if not self.size:
            return
        vectors = vectors.filter(F.size("embedding") == self.dimension)
        sample = self._sample(vectors)
        n_centroids = max(
            min(self.size // settings.list_size, len(sample) // _SAMPLES_PER_LIST), 1
        )
        self.graph = CentroidGraph(fit_balanced_centroids(sample, n_centroids), sample)
        self.ratio = self._ratio_for_recall(sample)
        # The materialized serial number spreads a list's postings across blocks, even if they all have the same id.
        self.postings = stage(
            self._posted(vectors).withColumn("serial", F.monotonically_increasing_id())
        )
        list_counts = self.postings.groupBy("list").count().toArrow()
        self.list_sizes = np.zeros(len(self.graph.centroids), np.int64)
        self.list_sizes[list_counts["list"].to_numpy()] = list_counts[
            "count"
        ].to_numpy()

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` approximate nearest neighbours of each row in ``queries`` (``vec_id``, ``embedding``).

        The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and ``score``, the exact distance in
        double precision. A query's own id is excluded, and ties go to the smaller id. Invalid queries
        produce no rows. Duplicate vector or query ids are deduplicated, keeping the minimum distance.
        """
        if not self.size:
            return queries.sparkSession.createDataFrame([], _NEIGHBOURS_SCHEMA)
        queries = _filter_valid_vectors(queries).filter(
            F.size("embedding") == self.dimension
        )
        queries = stage(
            queries.withColumn("key", F.unhex(F.md5(F.to_json("embedding"))))
        )
        # Search each distinct embedding once. Fetch k + 1 neighbours because self-matches are dropped later.
        candidates = self._candidates(
            queries.dropDuplicates(["key"]).drop("vec_id"), k + 1
        )
        query_keys = queries.select("key", F.col("vec_id").alias("query_id"))
        neighbours = join_lookup(
            query_keys, stage(_select_top_k(candidates, "key", k + 1)), ["key"], "inner"
        )
        return _select_top_k(neighbours.filter("vec_id <> query_id"), "query_id", k)

    def _sample(self, vectors: DataFrame) -> np.ndarray:
        max_rows = self.settings.sample_size
        sample_hash = F.pmod(F.xxhash64("embedding"), F.lit(1 << 40))
        sampled_df = (
            vectors.select("embedding")
            .filter(sample_hash < min(2 * max_rows / self.size, 1) * (1 << 40))
            .distinct()
        )
        sample = sampled_df.orderBy(sample_hash).limit(max_rows).toArrow()
        # The sample is empty only if nearly all rows are duplicates of a few vectors.
        return _to_matrix(
            (sample if len(sample) else vectors.limit(1).toArrow())["embedding"]
        )

    def _ratio_for_recall(self, sample: np.ndarray) -> float:
        """Calibrate the probe distance ratio against the true neighbours of queries from the sample.

        The distances to all centroids give the ratio that an exact search would need. It is increased until
        the graph search also reaches the target recall, falling back to infinity, which probes every list.
        """
        settings = self.settings
        centroids = self.graph.centroids
        queries = sample[:_CALIBRATION_QUERIES]
        ground_truth = find_nearest(queries, sample, 11)[0][:, 1:]
        if not ground_truth.size:
            return 1.0
        distances = np.sqrt(squared_distances(queries, centroids))
        closest = np.sort(distances, axis=1)[:, : settings.min_lists]
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = np.where(
                distances <= closest[:, -1:],
                1,
                distances / closest[:, :2].max(axis=1)[:, None],
            )
        assignments = assign_posting_lists(
            sample[ground_truth.ravel()],
            centroids,
            settings.replicas,
            settings.replica_ratio,
        )
        query_list_pairs = (
            assignments.owners // ground_truth.shape[1],
            assignments.values,
        )
        required_ratios = np.minimum.reduceat(
            ratios[query_list_pairs], assignments.offsets[:-1]
        )
        min_ratio = float(
            np.quantile(required_ratios, settings.target_recall, method="higher")
        )

        def meets_target_recall(ratio: float) -> bool:
            is_probed = np.zeros(distances.shape, bool)
            for row, query in zip(is_probed, queries):
                row[self.graph.lists_for(query, ratio, settings.min_lists)] = True
            return (
                np.mean(assignments.count(is_probed[query_list_pairs]) > 0)
                >= settings.target_recall
            )

        return next(
            filter(
                meets_target_recall, (min_ratio * factor for factor in _PROBE_RATIOS)
            ),
            np.inf,
        )

    def _posted(self, vectors: DataFrame) -> DataFrame:
        settings = self.settings
        centroids = share(vectors.sparkSession, self.graph.centroids)

        def build_postings(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                assignments = assign_posting_lists(
                    _to_matrix(batch["embedding"]),
                    centroids.value,
                    settings.replicas,
                    settings.replica_ratio,
                )
                yield batch.take(assignments.owners).append_column(
                    "list", pa.array(assignments.values)
                )

        return vectors.mapInArrow(
            build_postings, vectors.withColumn("list", F.lit(None).cast("long")).schema
        )

    def _candidates(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the ``k`` nearest candidates for each query ``key`` from each block it probes."""

        def scan(probes: pa.Table, postings: pa.Table) -> pa.Table:
            return _scan_block(probes, postings, k)

        probes, postings = (
            df.groupBy("block", "wave") for df in self._dealt(queries, k)
        )
        return probes.cogroup(postings).applyInArrow(
            scan, "key binary, vec_id long, score double"
        )

    def _dealt(self, queries: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
        """Return the query probes and the postings, keyed by ``block`` and ``wave`` for cogrouping.

        ``wave`` salts the queries of a hot block, and the block is replicated once per salt value.
        """
        probes = stage(self._probed(queries, k)).select(
            *queries.columns, F.inline("probes")
        )
        salt_counts = stage(
            probes.groupBy("block").agg(
                F.ceil(F.count("*") / self.settings.block_rows).alias("waves")
            )
        )
        n_blocks = int(self.list_sizes.sum()) // self.settings.block_rows + 1
        probes, postings = (
            join_lookup(df, salt_counts, ["block"], "inner", size=n_blocks)
            for df in (probes, self._in_blocks())
        )
        return (
            probes.withColumn("wave", F.expr("pmod(xxhash64(key), waves)")).drop(
                "waves"
            ),
            postings.withColumn("wave", F.expr("explode(sequence(0, waves - 1))")).drop(
                "waves"
            ),
        )

    def _probed(self, queries: DataFrame, k: int) -> DataFrame:
        ratio = self.ratio
        min_lists = max(self.settings.min_lists, k)
        block_rows = self.settings.block_rows
        index = share(
            queries.sparkSession, (self.graph, lengths_to_offsets(self.list_sizes))
        )

        def plan_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                    yield _add_probes(
                        batch.slice(start, _QUERY_BATCH_SIZE),
                        *index.value,
                        ratio,
                        min_lists,
                        block_rows,
                    )

        return queries.mapInArrow(
            plan_probes,
            queries.withColumn("probes", F.lit(None).cast(_PROBES_SCHEMA)).schema,
        )

    def _in_blocks(self) -> DataFrame:
        # The layout has only one row per centroid, so it is small enough to broadcast.
        sizes = self.list_sizes
        layout = pa.table(
            {
                "list": np.arange(len(sizes)),
                "start": lengths_to_offsets(sizes)[:-1],
                "size": sizes,
            }
        )
        postings = self.postings.join(
            F.broadcast(self.postings.sparkSession.createDataFrame(layout)), "list"
        )
        block = F.expr(
            f"(start + pmod(xxhash64(serial), size)) DIV {self.settings.block_rows}"
        )
        return postings.select("vec_id", "embedding", "list", block.alias("block"))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> abs(x) < double('inf'))"
    valid_df = vectors.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )
    return valid_df.select(F.col("vec_id").cast("long"), "embedding")


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(vectors).to_numpy().astype(float).reshape(len(vectors), -1)


def _select_top_k(candidates: DataFrame, query_col: str, k: int) -> DataFrame:
    deduplicated = candidates.groupBy(query_col, "vec_id").agg(
        F.min("score").alias("score")
    )
    rank = F.row_number().over(Window.partitionBy(query_col).orderBy("score", "vec_id"))
    return deduplicated.select(query_col, rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _add_probes(
    queries: pa.RecordBatch,
    graph: CentroidGraph,
    list_offsets: np.ndarray,
    ratio: float,
    min_lists: int,
    block_rows: int,
) -> pa.RecordBatch:
    """Add a ``probes`` column with each ``block`` a query needs and the ``lists`` to scan in it."""
    probe_lists = [
        graph.lists_for(query, ratio, min_lists)
        for query in _to_matrix(queries["embedding"])
    ]
    query_idx = np.repeat(np.arange(len(probe_lists)), list(map(len, probe_lists)))
    list_ids = np.concatenate(probe_lists)
    first_block = list_offsets[list_ids] // block_rows
    n_blocks = (list_offsets[list_ids + 1] - 1) // block_rows - first_block + 1
    query_idx = np.repeat(query_idx, n_blocks)
    list_ids = np.repeat(list_ids, n_blocks)
    block_ids = concat_ranges(first_block, n_blocks)
    group_starts = np.flatnonzero(
        np.diff(query_idx, prepend=-1) | np.diff(block_ids, prepend=-1)
    )
    fields = [
        pa.array(block_ids[group_starts]),
        pa.ListArray.from_arrays(np.append(group_starts, len(list_ids)), list_ids),
    ]
    probes = pa.StructArray.from_arrays(fields, ["block", "lists"])
    query_offsets = np.searchsorted(
        query_idx[group_starts], np.arange(len(queries) + 1)
    )
    return queries.append_column(
        "probes", pa.ListArray.from_arrays(query_offsets, probes)
    )


def _scan_block(probes: pa.Table, postings: pa.Table, k: int) -> pa.Table:
    empty_result = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    candidates = (
        _scan_lists(probes, postings, k) if len(probes) and len(postings) else []
    )
    query_idx, vec_ids, scores = _top_k_per_query(
        *map(np.concatenate, zip(empty_result, *candidates)), k
    )
    return pa.table(
        {"key": probes["key"].take(query_idx), "vec_id": vec_ids, "score": scores}
    )


def _scan_lists(
    probes: pa.Table, postings: pa.Table, k: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the ``_top_k_per_query`` results of each posting list for the queries that probe it."""
    postings = postings.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    list_ids = postings["list"].to_numpy()
    vec_ids = postings["vec_id"].to_numpy()
    vectors = _to_matrix(postings["embedding"])
    is_duplicate = np.append(
        False,
        (list_ids[1:] == list_ids[:-1])
        & (vec_ids[1:] == vec_ids[:-1])
        & (vectors[1:] == vectors[:-1]).all(1),
    )
    list_ids = list_ids[~is_duplicate]
    vec_ids = vec_ids[~is_duplicate]
    vectors = vectors[~is_duplicate]

    queries = _to_matrix(probes["embedding"])
    probe_lists = probes["lists"].combine_chunks()
    probed_list_ids = probe_lists.flatten().to_numpy()
    unique_list_ids, counts = np.unique(probed_list_ids, return_counts=True)
    queries_by_list = np.split(
        probe_lists.value_parent_indices().to_numpy()[np.argsort(probed_list_ids)],
        np.cumsum(counts),
    )
    for list_id, query_rows in zip(unique_list_ids, queries_by_list):
        start, stop = np.searchsorted(list_ids, [list_id, list_id + 1])
        for chunk in iter_chunks(query_rows, stop - start):
            query_idx, vector_idx, scores = _find_closest_pairs(
                queries[chunk], vectors[start:stop], vec_ids[start:stop], k
            )
            yield _top_k_per_query(
                chunk[query_idx], vec_ids[start + vector_idx], scores, k
            )


def _find_closest_pairs(
    queries: np.ndarray, vectors: np.ndarray, vec_ids: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Prefilter with a matrix product, then compute exact distances for pairs within rounding error of the top ``k`` ids.

    The vectors must be sorted by id.
    """
    approx_sq_distances = squared_distances(queries, vectors)
    id_starts = np.unique(vec_ids, return_index=True)[1]
    min_by_id = (
        approx_sq_distances
        if len(id_starts) == len(vec_ids)
        else np.minimum.reduceat(approx_sq_distances, id_starts, axis=1)
    )
    cutoff = (
        np.partition(min_by_id, k - 1, axis=1)[:, k - 1, None]
        if len(id_starts) > k
        else np.inf
    )
    query_idx, vector_idx = np.nonzero(
        approx_sq_distances
        <= cutoff + 1e-10 * (cutoff + (queries**2).sum(axis=1, keepdims=True))
    )
    pair_chunks = iter_chunks(np.arange(len(query_idx)), vectors.shape[1])
    exact_distances = [
        np.sqrt(
            ((queries[query_idx[chunk]] - vectors[vector_idx[chunk]]) ** 2).sum(axis=1)
        )
        for chunk in pair_chunks
    ]
    return query_idx, vector_idx, np.concatenate([np.empty(0), *exact_distances])


def _top_k_per_query(
    query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Deduplicate each query's candidates by id and return the top ``k``, ordered by score and then id."""
    order = np.lexsort((scores, vec_ids, query_idx))
    order = order[
        (np.diff(query_idx[order], prepend=-1) != 0)
        | (vec_ids[order] != np.roll(vec_ids[order], 1))
    ]
    order = order[np.lexsort((scores[order], query_idx[order]))]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_idx[order], query_idx[order]) < k
    ]
    return query_idx[order], vec_ids[order], scores[order]
