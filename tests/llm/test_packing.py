from __future__ import annotations

import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from daybook.llm import packing, queries
from daybook.llm.packing import DeficitRoundRobinSchedule, assemble_sequences, pack
from tests.llm.corpus import (
    make_documents_df,
    library_ids,
    generate_text,
    read_texts,
    word_bpe,
)


def assert_windows_contiguous(pieces: list, window_size: int) -> None:
    """Assert that windows are numbered from 0 and have no gaps or overlaps up to the last token."""
    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert (piece.sequence_id, piece.offset) == divmod(
            position, window_size
        ) and 0 < piece.length <= window_size - piece.offset
        position += piece.length


def get_window_mixtures(pieces: list) -> list[Counter]:
    windows = defaultdict(Counter)
    for piece in pieces:
        windows[piece.sequence_id][piece.source] += piece.length
    return [windows[sequence_id] for sequence_id in sorted(windows)]


def test_every_token_is_in_exactly_one_piece(spark, corpus_dir):
    pieces = queries.packed_pieces(spark, corpus_dir).collect()
    token_ids = {
        doc_id: np.array([*library_ids(text), 2], "<u4")
        for doc_id, text in read_texts(corpus_dir).items()
    }
    packed_counts = Counter()
    for piece in sorted(pieces):
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start : piece.start + piece.length]
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }
    assert_windows_contiguous(pieces, 4096)


def test_windows_match_target_shares_until_a_source_is_exhausted(spark):
    documents = make_documents_df(
        spark, ["a " * 49] * 60, source=["web", "books", "code"] * 20
    )
    windows = get_window_mixtures(
        pack(documents, word_bpe(), 100, 2, {"books": 0.5}).collect()
    )
    assert len(windows) == 30
    for window, expected in zip(windows, [(50, 25, 25)] * 20 + [(0, 50, 50)] * 10):
        assert np.allclose(
            [window["books"], window["web"], window["code"]], expected, rtol=0, atol=2
        )


def test_source_with_zero_share_is_packed_last(spark):
    documents = make_documents_df(spark, ["a " * 9] * 4, source=["spare", "web"] * 2)
    windows = get_window_mixtures(
        pack(documents, word_bpe(), 10, 2, {"web": 1.0}, min_run=1).collect()
    )
    assert windows == [{"web": 10}] * 2 + [{"spare": 10}] * 2


def test_deficits_carry_over_across_partitions(spark, cramped, monkeypatch):
    texts = [generate_text(seed, 5 + seed % 40) for seed in range(90)]
    shares = {"web": 1 / 3, "books": 3 / 7}
    baseline = pack(
        make_documents_df(spark, texts).coalesce(1), word_bpe(), 64, 2, shares
    ).collect()
    monkeypatch.setattr(packing, "_STRETCH_TOKENS", 100)
    partitioned_df = pack(
        make_documents_df(cramped, texts).repartition(5), word_bpe(), 64, 2, shares
    )
    assert sorted(partitioned_df.collect()) == sorted(baseline)
    assert (
        partitioned_df.filter("source = 'web'")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 1
    )


def test_schedule_matches_simulated_deficit_round_robin():
    shares = [Fraction(11, 16), Fraction(1, 4), Fraction(1, 16)]
    window_size = 10
    schedule = DeficitRoundRobinSchedule(
        np.array([1100, 400, 100]), np.array(shares, float), window_size, min_run=2
    )
    deficits, sent = [0, 0, 0], [0, 0, 0]
    for cycle in range(160):
        for queue, packet_size in enumerate((1, 1, 2)):
            assert schedule.turn_start(np.array(queue), np.array(cycle)) == sum(sent)
            num_packets, deficits[queue] = divmod(
                deficits[queue] + shares[queue] * window_size, packet_size
            )
            sent[queue] += num_packets * packet_size
    assert sent == [1100, 400, 100]


@settings(max_examples=100, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**13), st.floats(0, 1)), min_size=1, max_size=6
    ),
    st.floats(0, 1),
)
def test_schedule_cycles_stay_aligned_with_windows(queues, progress):
    sizes, shares = map(np.array, zip(*queues))
    schedule = DeficitRoundRobinSchedule(sizes, shares, 4096, 16)
    queue_ids = np.arange(len(queues))
    cycle = np.full(len(queues), int(progress * (schedule.cycles - 1)))
    before = schedule.sent(queue_ids, cycle)
    after = schedule.sent(queue_ids, cycle + 1)
    assert abs(before.sum() - cycle[0] * 4096) <= 16 * len(queues)
    assert (
        (after == before)
        | (after - before >= schedule.shortest_turns)
        | (after == sizes)
    ).all()
    assert (schedule.cycle_of(queue_ids, before) == cycle)[after > before].all()


def test_sources_beyond_max_queues_share_a_queue(spark):
    documents = make_documents_df(spark, ["a b c"] * 9, source=list("abcdefghi"))
    pieces = pack(documents, word_bpe(), 8, 2, max_queues=2).collect()
    assert sum(get_window_mixtures(pieces), Counter()) == dict.fromkeys("abcdefghi", 4)
    assert_windows_contiguous(pieces, 8)


def assert_tokens_preserved(pieces: list, texts: list[str]) -> None:
    tokens_by_doc = defaultdict(list)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert piece.start == len(tokens_by_doc[piece.doc_id])
        tokens_by_doc[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert tokens_by_doc == {
        doc_id: [*library_ids(text), 2] for doc_id, text in enumerate(texts)
    }


def max_mixture_drift(pieces: list) -> float:
    """Return the largest cumulative deviation, in tokens, of any source from its share at the end of any window."""
    windows = get_window_mixtures(pieces)
    sources = {piece.source for piece in pieces}
    cumulative = np.cumsum(
        [[window[source] for source in sources] for window in windows], axis=0
    )
    return np.abs(
        cumulative
        - np.outer(cumulative.sum(axis=1), cumulative[-1] / cumulative[-1].sum())
    ).max()


def test_mixture_drift_is_bounded_with_many_sources(spark):
    texts = ["a " * 399] * 300
    documents = make_documents_df(spark, texts, source=[f"site{i}" for i in range(300)])
    pieces = pack(documents, word_bpe(), 4096, 2).collect()
    assert max_mixture_drift(pieces) <= 32
    assert_tokens_preserved(pieces, texts)
    assert_windows_contiguous(pieces, 4096)


def test_shared_queue_order_is_independent_of_partitioning(spark, cramped, monkeypatch):
    texts = [generate_text(seed, 5 + seed % 40 if seed else 600) for seed in range(90)]
    sources = [f"site{i % 7}" for i in range(90)]
    baseline = pack(
        make_documents_df(spark, texts, source=sources).coalesce(1),
        word_bpe(),
        256,
        2,
        max_queues=1,
    ).collect()
    monkeypatch.setattr(packing, "_STRETCH_TOKENS", 100)
    partitioned_df = pack(
        make_documents_df(cramped, texts, source=sources).repartition(5),
        word_bpe(),
        256,
        2,
        max_queues=1,
    )
    assert sorted(partitioned_df.collect()) == sorted(baseline)
    assert max_mixture_drift(baseline) <= 32
    assert_tokens_preserved(baseline, texts)


def test_packs_null_and_duplicate_rows_despite_colliding_columns(spark):
    documents = make_documents_df(
        spark, ["a b", "a b", None, "a"], doc_id=[1, 1, None, None], source=[None] * 4
    )
    colliding_df = documents.withColumns(
        dict.fromkeys(["ids", "queue", "order", "offset", "doc_tokens"], F.lit("mine"))
    )
    pieces = pack(colliding_df, word_bpe(), 16, 2).collect()
    piece_counts = Counter(
        (piece.doc_id, piece.source, piece.length) for piece in pieces
    )
    assert piece_counts == {(1, "", 3): 2, (None, "", 1): 1, (None, "", 2): 1}
    assert_windows_contiguous(pieces, 16)


@pytest.mark.parametrize("doc_id", [7, None])
def test_heavily_duplicated_row_is_packed_across_multiple_tasks(cramped, doc_id):
    documents = make_documents_df(
        cramped, ["a " * 999] * 600, doc_id=[doc_id] * 600, source=["web"] * 600
    )
    pieces = (
        pack(documents, word_bpe(), 4096, 2)
        .drop("ids")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert (
        sum(piece.length for piece in pieces) == 600_000
        and len({piece.task for piece in pieces}) > 1
    )
    assert_windows_contiguous(pieces, 4096)


def test_empty_input_returns_no_pieces(spark):
    assert pack(make_documents_df(spark, []), word_bpe(), 16, 2).collect() == []


@pytest.mark.parametrize(("words", "padding"), [(10, 5), (11, 0)])
def test_last_window_is_padded_unless_length_is_power_of_two(spark, words, padding):
    pieces = pack(make_documents_df(spark, ["a " * words]), word_bpe(), 8, 70_000)
    ids = b"".join(
        window.ids
        for window in sorted(assemble_sequences(pieces, 8, pad_id=9).collect())
    )
    assert np.frombuffer(ids, "<u4").tolist() == [
        *library_ids("a " * words),
        70_000,
        *[9] * padding,
    ]
