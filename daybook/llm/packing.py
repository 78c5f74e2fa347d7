"""Pack documents into training windows that all have the same source mixture.

Each source is a token queue scheduled by deficit round-robin (Shreedhar and Varghese, 1996). In
every cycle a queue is credited with its share of one window, emits as many whole tokens as its
credit covers, and carries the remainder over as its deficit. The emitted tokens form one contiguous
stream, which is split into windows.

Documents can be split at any token, so the state after any cycle depends only on the queue sizes.
Each task can therefore compute the exact deficits left by all earlier windows without waiting for
the tasks that fill them, and the output matches that of a single sequential packer.

Every task holds the schedule in memory, so the number of queues is capped. The remaining sources
share a final overflow queue through a second round-robin, with their sizes kept in a DataFrame.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import RaggedArray, lengths_to_offsets, concat_ranges
from daybook.llm.tasks import (
    Columns,
    slice_by_bytes,
    sanitize_text,
    with_computed_columns,
)
from daybook.llm.token_counts import WordBpe
from daybook.operators.skew import HotKeys, join_lookup
from daybook.storage.scratch import stage

# Each queue is sorted in range buckets (the ``stretch`` column) of about this many tokens, up to 2^20 buckets.
_STRETCH_TOKENS = 1 << 16
_MAX_STRETCH_BITS = 20

# Lower bound on a share, so that a zero-share source is scheduled once the others are exhausted.
_LAST_IN_LINE = 1e-18

# The largest ``order`` value representable as a double.
_LAST_ORDER = np.nextafter(2.0**63, 0)

# A run is one queue entry: a whole document, or the part of it that its source emits in one turn.
_RUNS = "doc_id long, source string, doc_tokens long, start long, length long, order long, ids binary"
_PIECES = "doc_id long, source string, doc_tokens long, start long, length long, sequence_id long, offset long, ids binary"


class DeficitRoundRobinSchedule:
    """Deficit round-robin over queues of known ``sizes``. Methods are vectorized over cycles and queues.

    When a queue is exhausted, its share is redistributed proportionally among the others. A queue whose
    quantum is below ``min_run`` tokens accumulates credit and emits that many at once.
    """

    def __init__(
        self, sizes: np.ndarray, shares: np.ndarray, window_size: int, min_run: int
    ) -> None:
        self.sizes, self.window = sizes, window_size
        self.cycles = -(-int(sizes.sum()) // window_size)
        self._shares = np.maximum(shares / (shares.sum() or 1), _LAST_IN_LINE)
        quanta = self._shares * window_size
        self._packets = np.where(quanta < min_run, min_run, 1)
        self.shortest_turns = np.maximum(self._packets, quanta.astype(np.int64) - 1)
        # A queue's credit is its share times a global level that increases with the total tokens emitted.
        self._levels = np.sort(np.append(0, sizes / self._shares))
        self._sent_at_levels = np.minimum(
            sizes, np.outer(self._levels, self._shares)
        ).sum(axis=1)

    def sent(self, queue: np.ndarray | int, cycle: np.ndarray) -> np.ndarray:
        """Return the number of tokens ``queue`` has emitted before ``cycle``: its total credit minus its deficit."""
        credit = self._shares[queue] * np.interp(
            cycle * self.window, self._sent_at_levels, self._levels
        )
        deficit = credit % self._packets[queue]
        is_exhausted = (credit >= self.sizes[queue]) | (cycle >= self.cycles)
        return np.where(is_exhausted, self.sizes[queue], credit - deficit).astype(
            np.int64
        )

    def cycle_of(self, queue: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the cycle in which ``queue`` emits the token at ``position``."""
        cycle = np.zeros_like(position)
        for bit in reversed(range(self.cycles.bit_length())):
            candidate = cycle + (1 << bit)
            cycle = np.where(self.sent(queue, candidate) <= position, candidate, cycle)
        return cycle

    def turn_start(self, queue: np.ndarray, cycle: np.ndarray) -> np.ndarray:
        """Return the stream offset at which ``queue`` starts its turn in ``cycle``."""
        return sum(
            self.sent(other, cycle + (other < queue))
            for other in range(len(self.sizes))
        )


def pack(
    documents: DataFrame,
    tokenizer: WordBpe,
    window_size: int,
    end_id: int,
    shares: Mapping[str, float] | None = None,
    min_run: int = 16,
    seed: int = 0,
    max_queues: int = 255,
) -> DataFrame:
    """Tokenize ``documents`` (``doc_id``, ``source``, ``text``), split them into pieces and assign each to a window.

    ``shares`` maps sources to their fraction of every window, from 0 to 1. Unlisted sources split the
    remainder by size, so by default each window matches the corpus mixture. Shares only affect token
    order: every token appears in exactly one piece, and only the last window can be partial. Each
    source's documents are shuffled by ``seed``, independently of the input partitioning.
    Up to ``max_queues`` sources get a dedicated queue, listed sources first and then the largest. The rest
    share an overflow queue, which preserves their shares at the cost of a second shuffle of their tokens.

    A piece has ``doc_id``, ``source``, ``doc_tokens``, its ``start`` and ``length`` in the document,
    its ``sequence_id`` and ``offset``, and its ``ids`` as little-endian unsigned 32-bit integers.

    ``end_id`` is appended to each document and is the only token of a null or empty text. Long documents
    span multiple windows. A null source is treated as ``""``. Rows with a null or duplicate id are packed
    once each, like any other. Ordering depends on input position only for hot ids with too many rows for
    one task. Other columns are ignored, and empty input produces empty output.
    """
    shares = dict(shares or {})
    if (
        min(window_size, min_run) < 1
        or len(shares) > max_queues
        or not all(0 <= share <= 1 for share in shares.values())
    ):
        raise ValueError(
            f"window and min_run must be positive, with at most {max_queues} shares from 0 to 1"
        )
    id_type = np.promote_types(
        tokenizer.id_type, np.min_scalar_type(np.uint32(end_id))
    ).str
    documents = documents.select(
        F.col("doc_id").cast("long"), sanitize_text("source").alias("source"), "text"
    )
    encode = partial(_encode, tokenizer, end_id, id_type)
    tokens = with_computed_columns(
        documents, sanitize_text("text"), encode, "doc_tokens long, ids binary"
    ).drop("text")
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), F.coalesce("doc_id", F.xxhash64("ids"))), 1
    )
    tokens = stage(
        tokens.withColumns(
            {"order": sort_key, "serial": F.monotonically_increasing_id()}
        )
    )

    dedicated_sources, sizes = _plan_source_queues(tokens, list(shares), max_queues)
    unlisted_sizes = np.where(
        [name not in shares for name in [*dedicated_sources, None]], sizes, 0
    )
    default_shares = (
        max(0, 1 - sum(shares.values())) * unlisted_sizes / max(unlisted_sizes.sum(), 1)
    )
    schedule = DeficitRoundRobinSchedule(
        sizes,
        default_shares + [shares.get(name, 0) for name in [*dedicated_sources, None]],
        window_size,
        min_run,
    )

    def split_into_pieces(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                yield _pieces(batch[row_slice], schedule, id_type)

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["ids"]):
                yield _split_into_scheduled_runs(
                    batch[row_slice], schedule.cycles, min_run, id_type
                )

    runs = _salt_hot_order_keys(tokens).withColumns(
        {"start": F.lit(0).cast("long"), "length": F.col("doc_tokens")}
    )
    if sizes[-1]:
        has_dedicated_queue = F.col("source").isin(dedicated_sources)
        overflow_runs = stage(
            _with_source_positions(runs.filter(~has_dedicated_queue), seed).mapInArrow(
                split_into_runs, _RUNS
            )
        )
        runs = (
            runs.filter(has_dedicated_queue)
            .select(overflow_runs.columns)
            .unionByName(overflow_runs)
        )
    return _assign_queues(runs, dedicated_sources, sizes).mapInArrow(
        split_into_pieces, _PIECES
    )


def assemble_sequences(pieces: DataFrame, window_size: int, pad_id: int) -> DataFrame:
    """Return one row per window with its ``sequence_id``, ``n_tokens``, piece ``offsets`` and token ``ids``.

    The ids are padded to ``window_size`` unless the token count is a power of two.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window_size)
        .cast("int")
    )
    padded_ids = F.call_function(
        "rpad", ids, 4 * padded_length, F.lit(pad_id.to_bytes(4, "little"))
    )
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("offsets"),
        padded_ids.alias("ids"),
    )


def _encode(tokenizer: WordBpe, end_id: int, id_type: str, texts: pa.Array) -> Columns:
    ids = tokenizer.encode(texts)
    ids_with_eos = RaggedArray(
        np.insert(ids.values.astype(id_type), ids.offsets[1:], end_id),
        lengths_to_offsets(ids.lengths + 1),
    )
    return ids_with_eos.lengths, ids_with_eos.to_binary()


def _plan_source_queues(
    tokens: DataFrame, listed_sources: list[str], max_queues: int
) -> tuple[list[str], np.ndarray]:
    """Return the sources with a dedicated queue and the token count of each queue, with the overflow queue last."""
    source_sizes = tokens.groupBy("source").agg(F.sum("doc_tokens").alias("size"))
    ranked = source_sizes.orderBy(
        F.col("source").isin(listed_sources).desc(), F.desc("size"), "source"
    )
    dedicated_sizes = dict(sorted(ranked.take(max_queues)))
    overflow_size = (
        tokens.agg(F.sum("doc_tokens")).first()[0] - sum(dedicated_sizes.values())
        if len(dedicated_sizes) == max_queues
        else 0
    )
    return list(dedicated_sizes), np.array(
        [*dedicated_sizes.values(), overflow_size], np.int64
    )


def _salt_hot_order_keys(tokens: DataFrame) -> DataFrame:
    """Salt hot ``order`` keys per row so that their rows don't all land in one bucket."""
    if not (hot_keys := HotKeys(tokens, ["order"])):
        return tokens
    regular_rows, hot_rows = hot_keys.split(tokens)
    return regular_rows.unionByName(
        hot_rows.withColumn(
            "order", F.shiftrightunsigned(F.xxhash64("order", "serial"), 1)
        )
    )


def _with_source_positions(documents: DataFrame, seed: int) -> DataFrame:
    """Add each document's ``position`` within its source, plus the source's ``size`` and ``phase`` (0 to 1)."""
    source_sizes = stage(documents.groupBy("source").agg(F.sum("length").alias("size")))
    bucket_bits = F.least(
        F.ceil(F.log2(F.expr(f"size DIV {_STRETCH_TOKENS} + 1"))),
        F.lit(_MAX_STRETCH_BITS),
    ).cast("int")
    with_positions = _with_token_positions(
        join_lookup(documents, source_sizes, ["source"], "inner"), "source", bucket_bits
    )
    return with_positions.withColumn(
        "phase", F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 52)) / (1 << 52)
    )


def _split_into_scheduled_runs(
    documents: pa.RecordBatch, n_cycles: int, min_run: int, id_type: str
) -> pa.RecordBatch:
    """Split documents at their source's turn boundaries and set each run's ``order`` to its scheduled time.

    A source's credit grows linearly up to its size. It starts at a fraction of one turn, set by its
    ``phase``; otherwise all small sources would accumulate credit until the end of the stream.
    """
    positions, lengths, source_sizes, phases = (
        documents[name].to_numpy() for name in ("position", "length", "size", "phase")
    )
    quanta = np.maximum(source_sizes // n_cycles, min_run)
    n_turns = (positions + lengths - 1) // quanta - positions // quanta + 1
    doc_idx = np.repeat(np.arange(len(documents)), n_turns)
    emitted = concat_ranges(positions // quanta, n_turns) * quanta[doc_idx]
    turn_length = np.minimum(quanta[doc_idx], source_sizes[doc_idx] - emitted)
    scheduled_time = (emitted + phases[doc_idx] * turn_length) / source_sizes[doc_idx]
    run_start = np.maximum(emitted, positions[doc_idx])
    run_stop = np.minimum(emitted + turn_length, (positions + lengths)[doc_idx])

    ids = RaggedArray(
        RaggedArray.of_bytes(documents["ids"], id_type).values,
        lengths_to_offsets(run_stop - run_start),
    )
    run_columns = {
        "start": run_start - positions[doc_idx],
        "length": ids.lengths,
        "order": (scheduled_time * _LAST_ORDER).astype(np.int64),
    }
    doc_columns = {
        name: documents[name].take(doc_idx)
        for name in ("doc_id", "source", "doc_tokens")
    }
    return pa.record_batch(
        doc_columns | run_columns | {"ids": ids.to_binary().cast(pa.binary())}
    )


def _assign_queues(
    runs: DataFrame, dedicated_sources: list[str], sizes: np.ndarray
) -> DataFrame:
    """Add each run's ``queue`` and its ``position`` within that queue."""
    source_ordinal = F.array_position(
        F.lit(dedicated_sources).cast("array<string>"), F.col("source")
    )
    bucket_bits = F.lit(
        [
            min(int(size // _STRETCH_TOKENS).bit_length(), _MAX_STRETCH_BITS)
            for size in sizes
        ]
    )
    runs = runs.withColumn(
        "queue", F.pmod(source_ordinal - 1, F.lit(len(sizes))).cast("int")
    )
    with_positions = _with_token_positions(runs, "queue", bucket_bits[F.col("queue")])
    return with_positions.select(
        "doc_id", "source", "doc_tokens", "start", "length", "ids", "queue", "position"
    )


def _with_token_positions(
    runs: DataFrame, queue_col: str, bucket_bits: Column
) -> DataFrame:
    """Add ``position``, each run's token offset within its ``queue_col`` group.

    The leading ``bucket_bits`` of a run's ``order`` select its range bucket (``stretch``), and larger queues
    have more buckets. Tokens are shuffled once, by bucket; only the bucket totals are partitioned by queue.
    """
    runs = runs.withColumn(
        "stretch", F.call_function("shiftright", F.col("order"), 63 - bucket_bits)
    )

    def count_preceding_tokens(*order_by: str, partition_by: list[str]) -> Column:
        preceding_rows = (
            Window.partitionBy(*partition_by)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.coalesce(F.sum("length").over(preceding_rows), F.lit(0))

    bucket_keys = [queue_col, "stretch"]
    buckets = runs.groupBy(*bucket_keys).agg(F.sum("length").alias("length"))
    buckets = buckets.select(
        *bucket_keys,
        count_preceding_tokens("stretch", partition_by=[queue_col]).alias(
            "stretch_start"
        ),
    )
    position = F.col("stretch_start") + count_preceding_tokens(
        "order", "doc_id", "ids", "start", "doc_tokens", partition_by=bucket_keys
    )
    return runs.join(buckets.hint("shuffle_hash"), bucket_keys).withColumn(
        "position", position
    )


def _pieces(
    runs: pa.RecordBatch, schedule: DeficitRoundRobinSchedule, id_type: str
) -> pa.RecordBatch:
    """Split runs (whole or partial documents) at queue turn boundaries and window boundaries."""
    queues, positions, starts, lengths = (
        runs[name].to_numpy() for name in ("queue", "position", "start", "length")
    )

    # Probing at intervals no longer than the queue's shortest turn hits every turn that a run overlaps.
    strides = schedule.shortest_turns[queues]
    n_probes = -(-(lengths - 1) // strides) + 1
    run_idx = np.repeat(np.arange(len(runs)), n_probes)
    probe_positions = positions[run_idx] + np.minimum(
        concat_ranges(np.zeros_like(n_probes), n_probes) * strides[run_idx],
        lengths[run_idx] - 1,
    )
    cycle = schedule.cycle_of(queues[run_idx], probe_positions)
    is_new_turn = (np.diff(run_idx, prepend=-1) != 0) | (
        np.diff(cycle, prepend=-1) != 0
    )
    run_idx, cycle = run_idx[is_new_turn], cycle[is_new_turn]

    # Compute the stream range that each run occupies in each of those turns.
    queue = queues[run_idx]
    emitted = schedule.sent(queue, cycle)
    shift = schedule.turn_start(queue, cycle) - emitted
    stream_start = np.maximum(emitted, positions[run_idx]) + shift
    stream_stop = (
        np.minimum(schedule.sent(queue, cycle + 1), (positions + lengths)[run_idx])
        + shift
    )

    window_size = schedule.window
    n_windows = (stream_stop - 1) // window_size - stream_start // window_size + 1
    sequence_ids = concat_ranges(stream_start // window_size, n_windows)
    run_idx, shift, stream_start, stream_stop = (
        np.repeat(values, n_windows)
        for values in (run_idx, shift, stream_start, stream_stop)
    )
    stream_start, stream_stop = np.maximum(
        stream_start, sequence_ids * window_size
    ), np.minimum(stream_stop, (sequence_ids + 1) * window_size)

    ids = RaggedArray(
        RaggedArray.of_bytes(runs["ids"], id_type).values.astype("<u4"),
        lengths_to_offsets(stream_stop - stream_start),
    )
    piece_columns = {
        "start": starts[run_idx] + stream_start - shift - positions[run_idx],
        "length": ids.lengths,
        "sequence_id": sequence_ids,
    }
    doc_columns = {
        name: runs[name].take(run_idx) for name in ("doc_id", "source", "doc_tokens")
    }
    return pa.record_batch(
        doc_columns
        | piece_columns
        | {
            "offset": stream_start % window_size,
            "ids": ids.to_binary().cast(pa.binary()),
        }
    )
