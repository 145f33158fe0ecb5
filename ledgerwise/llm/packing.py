"""Pack token sequences of documents into as few fixed-length training sequences as possible.

Only the histogram of piece lengths decides how to pack.  Patterns of up to three
lengths that fill a sequence exactly are candidates; non-negative least squares
finds how often to repeat each so that together they use up the histogram.  The
counts are rounded down, and the pieces that remain are packed by best fit, again
by length.  The result is a small table of slots, and every piece finds its slot
by its rank among the pieces of its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import freeing_memory, stored
from ledgerwise.llm.tokens import cached_tokenizer, text_slices

PIECES = "doc_id long, piece int, start long, length int, ids binary, task int, place long"


def _cut(tokenizer_path: str, max_tokens: int, end_id: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, task, place = cached_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        for batch in batches:
            for first, size in text_slices(batch.column("text")):
                part = batch.slice(first, size)
                rows = []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), tokenizer.encode(part.column("text")), strict=True):
                    ids = np.append(ids, end)
                    # The first piece takes the remainder, the others are full.
                    head = (len(ids) - 1) % max_tokens + 1
                    start = 0
                    for piece, stop in enumerate(range(head, len(ids) + 1, max_tokens)):
                        rows.append((doc_id, piece, start, stop - start, ids[start:stop].tobytes(), task, place))
                        start, place = stop, place + 1
                columns = list(zip(*rows, strict=True))
                kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                    [field.split()[0] for field in PIECES.split(", ")])

    return run


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Token ids of every document, ended by ``end_id`` and cut where longer than a sequence.

    ``ids`` are little-endian unsigned 32-bit; a null text is an empty one.
    ``task`` and ``place`` tell pieces apart, also those of repeated rows.
    """
    pieces = docs.select("doc_id", "text").mapInArrow(_cut(tokenizer_path, max_tokens, end_id), PIECES)
    return stored(pieces, "token-pieces")


def _patterns(lengths: np.ndarray, max_tokens: int, most: int = 4000) -> np.ndarray:
    """Rows of up to three present lengths that add up to a full sequence, zeros at the end."""
    present = np.zeros(max_tokens + 1, bool)
    present[lengths] = True
    a, b = np.triu_indices(len(lengths))
    a, b = lengths[a], lengths[b]
    rest = max_tokens - a - b
    fits = (rest == 0) | ((rest >= b) & present[np.clip(rest, 0, max_tokens)])
    found = np.stack([a[fits], b[fits], rest[fits]], axis=1)
    pairs, triples = found[found[:, 2] == 0], found[found[:, 2] > 0]
    # Evenly spread triples are enough to reach every length.
    step = max(1, len(triples) // max(1, most - len(pairs)))
    return np.concatenate([pairs, triples[::step]])


def non_negative_least_squares(patterns: np.ndarray, wanted: np.ndarray, rounds: int = 400) -> np.ndarray:
    """Repeat counts x >= 0 that bring the patterns' lengths close to ``wanted`` in least squares.

    Accelerated projected gradient on the sparse pattern matrix, whose columns hold
    at most three ones.
    """
    used = (patterns > 0).astype(float)

    def spread(x: np.ndarray) -> np.ndarray:
        return np.bincount(patterns.ravel(), (used * x[:, None]).ravel(), len(wanted))

    def gather(r: np.ndarray) -> np.ndarray:
        return (r[patterns] * used).sum(axis=1)

    # The largest row sum of A'A bounds its norm.
    step = 1 / max(1.0, gather(spread(np.ones(len(patterns)))).max())
    x = y = np.zeros(len(patterns))
    pace = 1.0
    for _ in range(rounds):
        after = np.maximum(0, y - step * gather(spread(y) - wanted))
        faster = (1 + np.sqrt(1 + 4 * pace * pace)) / 2
        y = after + (pace - 1) / faster * (after - x)
        x, pace = after, faster
    return x


def plan_slots(histogram: dict[int, int], max_tokens: int) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go: (length, first rank, last rank, sequence of the first rank, offset).

    Pieces of one length take the ranks from 0 up; those from the first to the last
    rank of a row lie in consecutive sequences at the same offset.
    """
    left = np.zeros(max_tokens + 1, np.int64)
    for length, count in histogram.items():
        left[length] = count
    ranks, slots, sequences = np.zeros(max_tokens + 1, np.int64), [], 0

    def place(lengths: list[int], repeats: int) -> None:
        nonlocal sequences
        offset, first = 0, sequences
        for length in lengths:
            # Two equal lengths of a pattern take two rank ranges.
            slots.append((length, int(ranks[length]), int(ranks[length]) + repeats - 1, first, offset))
            ranks[length] += repeats
            left[length] -= repeats
            offset += length
        sequences += repeats

    if left[max_tokens]:
        place([max_tokens], int(left[max_tokens]))
    lengths = np.flatnonzero(left)
    patterns = _patterns(lengths, max_tokens)
    if len(patterns):
        repeats = non_negative_least_squares(patterns, left.astype(float))
        for i in np.argsort(-repeats):
            own = [int(n) for n in patterns[i] if n]
            times = min([int(repeats[i]), *(int(left[n]) // own.count(n) for n in own)])
            if times > 0:
                place(own, times)
    # Best fit for the rest, longest first; equal sequences are packed together.
    while left.any():
        own, room = [], max_tokens
        free = left.copy()
        while room and (fitting := np.flatnonzero(free[: room + 1])).size:
            own.append(int(fitting[-1]))
            free[own[-1]] -= 1
            room -= own[-1]
        place(own, min(int(left[n]) // own.count(n) for n in own))
    return slots


def pack(pieces: DataFrame, max_tokens: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of at most ``max_tokens``.

    ``pieces`` come from ``tokenized_pieces``; their columns ``task`` and ``place``
    are used up.  Sequences have no gaps: each piece starts where another ends.  The
    driver sees the histogram only, at most one count per length.
    """
    counts = stored(pieces.groupBy("task", "length").agg(F.count("*").alias("pieces")), "piece-counts")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("pieces").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, max_tokens), "length int, first long, last long, sequence long, offset int")
    # Rank among all pieces of the length: those of earlier tasks, then those before it in its own task.
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("task", "length", F.coalesce(F.sum("pieces").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("task", "length").orderBy("place")
    ranked = (
        pieces.select("task", "place", "length").withColumn("__within", F.row_number().over(within) - 1).join(before, ["task", "length"])
        .withColumn("__rank", F.col("before") + F.col("__within"))
    )
    # Slots of one length as sorted arrays: a piece finds its range without a range join.
    table = slots.groupBy("length").agg(
        F.sort_array(F.collect_list(F.struct("first", "last", "sequence", "offset"))).alias("__slots"))
    # At most a row for each length.
    placed = ranked.join(F.broadcast(table), "length").withColumn(
        "__slot", F.filter("__slots", lambda s: F.col("__rank").between(s["first"], s["last"]))[0])
    # The ids move once, for this join.
    places = placed.select(
        "task", "place", (F.col("__slot.sequence") + F.col("__rank") - F.col("__slot.first")).alias("sequence_id"),
        F.col("__slot.offset").cast("long").alias("offset"))
    return pieces.join(places, ["task", "place"]).drop("task", "place")
