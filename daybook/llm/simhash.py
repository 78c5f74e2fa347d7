"""Cluster near-duplicate documents using SimHash and an inverted index on fingerprint bytes.

Fingerprints within Hamming distance d match in at least 8 - d of their 8 bytes. The index groups
fingerprints that have the same bytes at the same positions. Candidate pairs are filtered to those
with at least 8 - d matching bytes, then verified by their exact Hamming distance.

A posting list keyed on a single position and byte would hold 1/256 of the corpus. However, every
qualifying pair has three matching bytes among the first d + 3 positions, so the index stores the
intersections of three such lists instead. Each is 65,536 times shorter, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from daybook.llm.arrays import LOWERCASE_TABLE, WordBatch, concat_ranges
from daybook.llm.tasks import (
    Columns,
    ship_library,
    sanitize_text,
    with_computed_columns,
)
from daybook.operators.graph import connected_components
from daybook.operators.skew import join_lookup
from daybook.storage.scratch import stage

_SEED = 42
_KEY_BYTES = 3

# Long posting lists are split into blocks of about this many fingerprints. Tasks compare two blocks at a time.
BLOCK_SIZE = 4096

# Fingerprints sampled per block to estimate posting list sizes. Affects only load balancing, not results.
_PROBES_PER_BLOCK = 64

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def with_fingerprint(
    rows: DataFrame, shingle_words: int, text: str = "text"
) -> DataFrame:
    """Add or replace ``fingerprint``, the 64-bit SimHash of the full text as a long.

    Text is split on ASCII whitespace and A-Z is lowercased. A bit is set if it is set in more than half
    the XXH64 hashes of the space-joined shingles, including duplicates, so ties give 0. A text shorter
    than a shingle is treated as one shingle. Null texts and texts without words have fingerprint 0.
    """
    return with_computed_columns(
        rows,
        sanitize_text(text),
        partial(_compute_fingerprints, shingle_words),
        "fingerprint long",
        1 << 20,
    )


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each row of ``documents`` (``doc_id``, ``text``).

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and
    ``component_id`` is the smallest ID in the connected component. Texts without words are clustered
    like any others. All rows are returned, including duplicates. Rows with a null ID are clustered
    too, but ``component_id`` is null only if every ID in the component is null. Other columns are
    ignored, and empty input produces an empty result.
    """
    clustered = _assign_clusters(
        documents.select("doc_id", "text"), shingle_words, max_distance
    )
    cluster_stats = clustered.groupBy("class").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("members")
    )
    clustered = join_lookup(
        clustered, stage(cluster_stats.filter("members > 1").drop("members")), ["class"]
    )
    return clustered.select(
        "doc_id", "fingerprint", F.coalesce("first", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Keep exactly one row per cluster (see ``cluster_near_duplicates``), preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls ordered last. Ties are broken by the
    hash of the text, then by the hash of the whole row.
    Texts are not shuffled as long as the keys of the duplicate rows can be broadcast.
    """
    keys = ["doc_id", "text_hash"]
    key_cols = [F.col("doc_id"), F.xxhash64(sanitize_text("text")).alias("text_hash")]
    members = _assign_clusters(
        documents.select(*key_cols, "text"), shingle_words, max_distance
    )
    members = members.withColumn(
        "place", F.struct(F.isnull("doc_id").alias("is_last"), *keys)
    )
    cluster_stats = members.groupBy("class").agg(
        F.min("place").alias("first"), F.count("*").alias("members")
    )
    members = join_lookup(
        members, stage(cluster_stats.filter("members > 1")), ["class"], "inner"
    )
    is_canonical = F.col("place").eqNullSafe(F.col("first"))
    duplicate_keys = stage(
        members.groupBy(*keys, is_canonical.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )

    keyed_rows = documents.select(*key_cols, F.struct("*").alias("row"))
    deduplicated = join_lookup(
        keyed_rows, duplicate_keys.select(*keys), keys, "left_anti", nulls_match=True
    )
    tied_keys = duplicate_keys.filter("stays").select(*keys)
    if num_tied_keys := tied_keys.count():
        tied_rows = join_lookup(
            keyed_rows,
            tied_keys,
            keys,
            "left_semi",
            size=num_tied_keys,
            nulls_match=True,
        )
        deduplicated = deduplicated.union(
            tied_rows.groupBy(*keys).agg(
                F.min_by("row", F.xxhash64(F.col("row").cast("string")))
            )
        )
    return deduplicated.select("row.*")


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Build edges (``src``, ``dst``) that connect the distinct ``fingerprints`` into near-duplicate clusters.

    Each posting list's matching pairs are reduced to a spanning forest. This preserves the connected
    components and keeps the edge count linear in the fingerprints even when the pair count is quadratic.
    """
    if not 0 <= max_distance < 8:
        raise ValueError(
            "fingerprints are sure to share a byte only at a distance from 0 to 7"
        )

    def build_partition_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for list_ids, batch_fingerprints in _rebatch_by_posting_list(batches):
            yield _spanning_forest_edges(list_ids, batch_fingerprints, max_distance)

    ship_library(fingerprints.sparkSession)
    postings = _split_long_lists(fingerprints, max_distance, block_size).select(
        "list", "fingerprint"
    )
    postings = postings.repartition("list").sortWithinPartitions("list", "fingerprint")
    return postings.mapInArrow(build_partition_edges, "src long, dst long").distinct()


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> Columns:
    words = WordBatch(texts, LOWERCASE_TABLE)
    widths = np.minimum(words.counts, shingle_words)
    shingle_counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
    text_idx = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word_idx = concat_ranges(words.by_text[:-1], shingle_counts)
    starts = words.spelled.offsets[first_word_idx]
    stops = words.spelled.offsets[first_word_idx + widths[text_idx]] - 1
    word_bytes = words.spelled.values.tobytes()
    shingles = (
        word_bytes[start:stop]
        for start, stop in zip(memoryview(starts), memoryview(stops))
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(_SEED)), "<u8", len(first_word_idx)
    )

    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return [
        np.packbits(
            2 * np.hstack(bit_counts) > shingle_counts[:, None],
            axis=1,
            bitorder="little",
        )
        .view("<i8")
        .ravel()
    ]


def _assign_clusters(
    rows: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Replace ``text`` with its ``fingerprint`` and cluster label (``class``). Duplicates are indexed only once."""
    rows = stage(with_fingerprint(rows, shingle_words).drop("text"))
    edges = build_fingerprint_edges(_distinct_fingerprints(rows), max_distance)
    labels = stage(
        connected_components(stage(edges)).withColumnRenamed("node", "fingerprint")
    )
    return join_lookup(rows, labels, ["fingerprint"]).select(
        *rows.columns, F.coalesce("component", "fingerprint").alias("class")
    )


def _distinct_fingerprints(rows: DataFrame) -> DataFrame:
    """Return distinct fingerprints, repartitioned to prevent coalescing because indexing explodes these small rows."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.select("fingerprint").distinct().repartition(num_partitions)


def _build_posting_lists(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Explode each fingerprint into its postings. The ``list`` ID encodes the byte positions and their values."""
    key_width = min(_KEY_BYTES, 8 - max_distance)
    leading_bytes = [
        f"(shiftright(fingerprint, {8 * position}) & 255)"
        for position in range(max_distance + key_width)
    ]
    list_id_exprs = [
        " + ".join(
            f"{digit} * {256**exponent}L"
            for exponent, digit in enumerate([*key_bytes, combination_id])
        )
        for combination_id, key_bytes in enumerate(
            combinations(leading_bytes, key_width)
        )
    ]
    return fingerprints.selectExpr(
        "fingerprint", f"explode(array({', '.join(list_id_exprs)})) AS list"
    )


def _split_long_lists(
    fingerprints: DataFrame, max_distance: int, block_size: int
) -> DataFrame:
    """Build the postings, splitting each oversized posting list into one list per pair of blocks."""
    postings = _build_posting_lists(fingerprints, max_distance)
    stride = max(block_size // _PROBES_PER_BLOCK, 1)
    sampled_postings = _build_posting_lists(
        fingerprints.filter(f"pmod(hash(fingerprint), {stride}) = 0"), max_distance
    )
    num_blocks = F.ceil(F.count("*") * stride / block_size).alias("blocks")
    long_lists = stage(
        sampled_postings.groupBy("list").agg(num_blocks).filter("blocks > 2")
    )
    if not (num_long_lists := long_lists.count()):
        return postings
    return (
        join_lookup(postings, long_lists, ["list"], size=num_long_lists)
        .fillna({"blocks": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(fingerprint), blocks) AS own",
            "explode(sequence(0, blocks - 1)) AS other",
        )
        .filter("own <> other OR blocks = 1")
        .selectExpr(
            "list | shiftleft(least(own, other) * blocks + greatest(own, other), 32) AS list",
            "fingerprint",
        )
    )


def _rebatch_by_posting_list(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rebatch sorted postings so that no posting list spans a batch boundary."""
    list_ids = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        list_ids = np.append(list_ids, batch["list"].to_numpy())
        fingerprints = np.append(fingerprints, batch["fingerprint"].to_numpy())
        last_list_start = np.searchsorted(list_ids, list_ids[-1])
        yield list_ids[:last_list_start], fingerprints[:last_list_start]
        list_ids = list_ids[last_list_start:]
        fingerprints = fingerprints[last_list_start:]
    yield list_ids, fingerprints


def _spanning_forest_edges(
    list_ids: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    """Build a spanning forest of matching pairs, comparing entries at increasing offsets in all lists at once."""
    bits = fingerprints.view(np.uint64)
    list_ends = np.searchsorted(list_ids, list_ids, "right")
    indices = np.arange(len(fingerprints))
    parents, left = indices.copy(), indices
    for offset in count(1):
        if not len(left := left[left + offset < list_ends[left]]):
            break
        diff_bits = bits[left] ^ bits[left + offset]
        matching_bytes = np.bitwise_count(
            (diff_bits.view(np.uint8) == 0).view(np.uint64)
        )
        candidates = np.flatnonzero(matching_bytes >= 8 - max_distance)
        verified = left[
            candidates[np.bitwise_count(diff_bits[candidates]) <= max_distance]
        ]
        _union_pairs(parents, verified, verified + offset)
    roots = _roots(parents, indices)
    return pa.record_batch(
        {
            "src": fingerprints[roots[roots != indices]],
            "dst": fingerprints[roots != indices],
        }
    )


def _union_pairs(parents: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge the union-find trees of each pair in place, using the smallest node as the root."""
    while len(left):
        left = _roots(parents, left)
        right = _roots(parents, right)
        roots_differ = left != right
        left, right = (
            np.maximum(left, right)[roots_differ],
            np.minimum(left, right)[roots_differ],
        )
        np.minimum.at(parents, left, right)


def _roots(parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while (parents[nodes] != nodes).any():
        parents[nodes] = parents[parents[nodes]]
        nodes = parents[nodes]
    return nodes
