from __future__ import annotations

from math import dist, inf, nan

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from daybook.llm import queries
from daybook.llm.centroids import (
    CentroidGraph,
    fit_balanced_centroids,
    assign_posting_lists,
    find_nearest,
)
from daybook.llm.neighbours import IndexSettings, VectorIndex
from tests.comparing import collect_rows


def make_vectors_df(spark, vectors, ids=None):
    ids = pa.array(ids or range(len(vectors)), "int64")
    vectors = pa.array(list(vectors), pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": vectors}))


def generate_clustered_vectors(size: int, dimension: int = 16) -> np.ndarray:
    rng = np.random.default_rng(1)
    return rng.normal(size=(30, dimension))[rng.zipf(1.3, size) % 30] * 3 + rng.normal(
        size=(size, dimension)
    )


def compute_recall(results: list, vectors: np.ndarray) -> float:
    """Validate ranks and scores, and return recall@10 against a brute-force search."""
    hits = []
    for query_id in range(0, len(vectors), 100):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = inf
        ranked = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (row.score, row.vec_id),
        )
        assert [row.rank for row in ranked] == list(range(1, 11))
        assert [row.score for row in ranked] == pytest.approx(
            [distances[row.vec_id] for row in ranked], abs=1e-12
        )
        hits.extend(
            np.isin(
                np.argsort(distances, kind="stable")[:10],
                [row.vec_id for row in ranked],
            )
        )
    return np.mean(hits)


def test_recall_on_sample_vectors(spark, data_root):
    vectors = (
        pq.read_table(data_root / "sf0.1/embeddings.parquet")
        .sort_by("vec_id")["embedding"]
        .to_pylist()
    )
    assert (
        compute_recall(
            queries.nearest_neighbours(spark, str(data_root / "sf0.1")).collect(),
            np.array(vectors),
        )
        >= 0.9
    )


def test_recall_with_small_sample_small_blocks_and_duplicate_vectors(spark):
    vectors = generate_clustered_vectors(6000)
    vectors[::3] = vectors[0]
    df = make_vectors_df(spark, vectors)
    index = VectorIndex(df, IndexSettings(sample_size=1500, min_lists=2, block_rows=50))
    assert (
        index.postings.select("vec_id").distinct().count()
        == len(vectors)
        < index.list_sizes.sum()
    )
    assert (
        compute_recall(
            index.search(df.filter("vec_id % 100 = 0"), 10).collect(), vectors
        )
        >= 0.9
    )


def test_recall_across_many_well_separated_clusters(spark, tmp_path):
    rng = np.random.default_rng(5)
    vectors = np.repeat(rng.normal(size=(60, 64)) * 3, 1000, axis=0) + rng.normal(
        size=(60_000, 64)
    )
    table = pa.table({"vec_id": np.arange(len(vectors)), "embedding": list(vectors)})
    pq.write_table(table, tmp_path / "vectors.parquet")
    table = spark.read.parquet(str(tmp_path / "vectors.parquet"))
    results = VectorIndex(table).search(table.filter("vec_id % 100 = 0"), 10).collect()
    assert {
        row.query_id for row in results if row.vec_id // 1000 != row.query_id // 1000
    } == set()
    assert compute_recall(results, vectors) >= 0.97


def test_distance_ratio_compensates_for_lists_missed_by_graph_search(spark):
    rng = np.random.default_rng(6)
    vectors = np.tile(rng.normal(size=(12, 32)) * 3, (400, 1)) + rng.normal(
        size=(4800, 32)
    )
    index = VectorIndex(make_vectors_df(spark, vectors), IndexSettings(list_size=16))
    index.graph._entries = index.graph._entries[:1]
    ratio = index._ratio_for_recall(vectors)
    nearest_lists = find_nearest(vectors[:120], index.graph.centroids, 1)[0].ravel()
    assert (
        np.mean(
            [
                list_id in index.graph.lists_for(query, ratio, 16)
                for query, list_id in zip(vectors, nearest_lists)
            ]
        )
        >= 0.95
    )


def test_block_is_replicated_only_for_queries_that_probe_it(spark):
    df = make_vectors_df(spark, np.random.default_rng(4).uniform(1, 2, (4000, 2)))
    index = VectorIndex(df, IndexSettings(list_size=16, min_lists=2, block_rows=40))
    queries_df = df.selectExpr("vec_id AS key", "embedding")
    # Replicating every block for each batch of 40 queries would produce 100 copies.
    probes, postings = index._dealt(queries_df, 2)
    assert postings.count() < 5 * index.list_sizes.sum()
    assert probes.groupBy("block", "wave").count().filter("count > 80").isEmpty()
    assert (
        index._dealt(queries_df.filter("key = 0"), 2)[1].count()
        < index.list_sizes.sum() / 10
    )


def test_heavily_duplicated_row_does_not_skew_blocks_without_broadcast(cramped):
    vectors = generate_clustered_vectors(1200)
    df = make_vectors_df(
        cramped, [*vectors, *[vectors[100]] * 600], [*range(1200), *[100] * 600]
    )
    index = VectorIndex(df, IndexSettings(block_rows=50))
    assert index._in_blocks().groupBy("block").count().filter("count > 100").isEmpty()
    assert (
        compute_recall(
            index.search(df.filter("vec_id % 100 = 0"), 10).collect(), vectors
        )
        >= 0.9
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid = {0: [1, 0], 5: [1, 0], 3: [0, 1], 2: [0, -1], 9: [1e30, 0]}
    invalid = [None, [], [0, -0.0], [1, None], [1, nan], [inf, 1], [-inf, 1], [1, 2, 3]]
    vectors = [*valid.values(), *[[0, 1]] * 20, [1, 0.5], *invalid]
    df = make_vectors_df(
        spark, vectors, [*valid, *[3] * 20, None, *range(100, 900, 100)]
    )
    df = df.withColumns(dict.fromkeys(["list", "key", "score", "rank"], F.lit("mine")))
    results = sorted(
        collect_rows(VectorIndex(df).search(df.filter("vec_id % 100 = 0"), 10))
    )
    assert results == [
        (0, rank, vec_id, dist([1, 0], valid[vec_id]))
        for rank, vec_id in enumerate([5, 2, 3, 9], 1)
    ]


def test_duplicate_id_does_not_displace_other_neighbours(spark):
    vectors = [[1.0, 0], *([1, step / 100] for step in range(1, 21)), [1, 1], [1, 2]]
    df = make_vectors_df(spark, vectors, [0, *[7] * 20, 8, 9])
    results = sorted(collect_rows(VectorIndex(df).search(df.filter("vec_id = 0"), 3)))
    assert results == [(0, 1, 7, 0.01), (0, 2, 8, 1.0), (0, 3, 9, 2.0)]


@pytest.mark.parametrize("vectors", [[], [None], [[1.0]]])
def test_too_few_vectors_return_no_rows(spark, vectors):
    df = make_vectors_df(spark, vectors)
    result_df = VectorIndex(df).search(df, 10)
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_posting_lists_are_balanced_for_skewed_clusters():
    vectors = generate_clustered_vectors(5000)
    sizes = np.bincount(
        find_nearest(vectors, fit_balanced_centroids(vectors, 100), 1)[0].ravel()
    )
    assert sizes.max() <= 2.5 * sizes.mean()


def test_replicates_only_boundary_vectors_and_skips_occluded_lists():
    centroids = np.array([[0.0, 0], [10, 0], [10.2, 0]])
    assignments = assign_posting_lists(
        np.array([[1.0, 0], [4.9, 0]]), centroids, replicas=3, ratio=1.2
    )
    assert (assignments.values.tolist(), assignments.lengths.tolist()) == (
        [0, 0, 1],
        [1, 2],
    )


def test_graph_search_finds_lists_within_distance_ratio():
    points = np.random.default_rng(2).normal(size=(2050, 8))
    graph = CentroidGraph(points[:2000], sample=points[:2000])
    for query in points[2000:]:
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        expected = np.union1d(
            np.flatnonzero(distances <= 1.3 * np.sort(distances)[1]),
            distances.argsort()[:8],
        )
        assert np.isin(expected, graph.lists_for(query, 1.3, 8)).mean() >= 0.85
        assert len(graph.lists_for(query, 1.3, 8)) <= len(expected) < 100


def test_high_dimensional_vectors_are_replicated():
    vectors = np.random.default_rng(3).normal(size=(1000, 64))
    assert (
        assign_posting_lists(
            vectors, fit_balanced_centroids(vectors, 20), replicas=4, ratio=1.1
        ).lengths.mean()
        > 1.5
    )


def test_probes_compact_list_with_centroid_outside_distance_ratio():
    centroids = np.array([[1.0, 0], [0, 1], [-3, 0], [0, -30]])
    graph = CentroidGraph(
        centroids, sample=np.array([[6.0, 0], [0, 6], [-3, 0], [0, -30]])
    )
    assert graph.lists_for(np.zeros(2), 1.1, 2).tolist() == [0, 1, 2]
