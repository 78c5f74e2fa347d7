from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daybook.llm import queries
from daybook.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    cluster_near_duplicates,
)
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    lower,
    generate_text,
    read_texts,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(lower(text))
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def connected_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(components[node]) for node in nodes}


def is_within_hamming_distance(left: int, right: int, max_distance: int = 4) -> bool:
    return ((left ^ right) % 2**64).bit_count() <= max_distance


def test_clusters_match_brute_force(spark, corpus_dir):
    fingerprints = {
        doc_id: fingerprint(text) for doc_id, text in read_texts(corpus_dir).items()
    }
    component_ids = connected_components(
        fingerprints,
        [
            pair
            for pair in combinations(fingerprints, 2)
            if is_within_hamming_distance(*map(fingerprints.get, pair))
        ],
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_ids[doc_id])
        for doc_id in fingerprints
    ]
    assert_same_rows(collect_rows(queries.simhash_classes(spark, corpus_dir)), expected)


@pytest.mark.parametrize(
    ("distance", "block_size"), [(4, 4096), (4, 20), (1, 4096), (7, 50)]
)
def test_edges_preserve_connectivity_regardless_of_which_bits_differ(
    spark, distance, block_size
):
    rng = random.Random(distance)
    fingerprints = set()
    for num_flipped in (distance, distance + 1):
        for positions in combinations(range(8), num_flipped):
            base = rng.getrandbits(64)
            fingerprints |= {
                base,
                base
                ^ sum(1 << 8 * position + rng.randrange(8) for position in positions),
            }
    # Add many fingerprints that share five bytes and form chains of near-duplicates.
    fingerprints |= {
        sum(1 << bit for bit in rng.sample(range(20, 40), 8)) for _ in range(150)
    }
    fingerprints = np.array(list(fingerprints), np.uint64).view(np.int64)
    edges = collect_rows(
        build_fingerprint_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            distance,
            block_size,
        )
    )
    nodes = fingerprints.tolist()
    all_edges = [
        pair
        for pair in combinations(nodes, 2)
        if is_within_hamming_distance(*pair, distance)
    ]
    assert connected_components(nodes, edges) == connected_components(nodes, all_edges)


def test_edge_count_is_linear_in_dense_cluster_size(spark):
    fingerprints = [(1 << i) | (1 << j) for i, j in combinations(range(63), 2)]
    edges = collect_rows(
        build_fingerprint_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})), 4
        )
    )
    assert len(edges) < 10 * len(fingerprints) and set(
        connected_components(fingerprints, edges).values()
    ) == {3}


def test_handles_nulls_duplicates_and_hot_key_without_broadcast(cramped):
    long_text = generate_text(1, 3000)
    other_text = generate_text(2, 60)
    assert (
        0
        < (
            fingerprint(long_text) ^ fingerprint(long_text + " and some more")
        ).bit_count()
        <= 4
    )
    rows = [
        (5, long_text),
        (5, long_text),
        (None, long_text.upper()),
        (8, long_text + " and some more"),
        (8, other_text),
        (3, None),
        (2, " "),
    ]
    rows += [(None, "alone"), (None, "alone")]
    rows += [(doc_id, "hot") for doc_id in range(100, 200)]
    documents = make_documents_df(
        cramped, [text for _, text in rows], doc_id=[doc_id for doc_id, _ in rows]
    )
    documents = documents.withColumns(
        dict.fromkeys(["fingerprint", "class", "row", "text_hash"], F.lit("mine"))
    )

    clusters_df = cluster_near_duplicates(documents, 4, 4).select(
        "doc_id", "component_id"
    )
    expected = [
        (5, 5),
        (5, 5),
        (None, 5),
        (8, 5),
        (8, 8),
        (3, 2),
        (2, 2),
        *[(None, None)] * 2,
    ]
    assert_same_rows(
        collect_rows(clusters_df),
        expected + [(doc_id, 100) for doc_id in range(100, 200)],
    )
    deduplicated_df = drop_near_duplicates(documents, 4, 4)
    assert deduplicated_df.columns == documents.columns
    expected = [
        (5, long_text),
        (8, other_text),
        (2, " "),
        (None, "alone"),
        (100, "hot"),
    ]
    assert_same_rows(collect_rows(deduplicated_df.select("doc_id", "text")), expected)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(make_documents_df(spark, []), 4, 4).collect() == []
