"""Find every passage of a given number of bytes that occurs twice anywhere in a corpus.

Sorting all suffixes of a corpus would move each byte hundreds of times.  Instead,
every window of ``length`` bytes picks an anchor, its smallest hashed piece; equal
windows pick equal anchors at the same place.  Only anchors that occur twice go on.
Their suffixes, and what stands before them, are sorted by Spark across the cluster.
Common-prefix lengths of sorted neighbours are then computed once, and tell for
every window at once which others share it, without comparing text again.
Anchors that stand in very many places do not fit one task: what surrounds them is
merged where it is equal, and its windows are counted by their hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import freeing_memory, row_key, stored

PIECE = 128  # bytes of an anchor
MANY = 1000  # places of an anchor that are compared in one task
_SLICE = 1 << 22
_BASE = np.uint64(0x9E3779B97F4A7C15)
_PLACE = np.uint64(2**40 - 1)


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Anchors of all windows: text number, place, first and last window start, hash of the piece."""
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    pieces, windows = len(data) - PIECE + 1, len(data) - length + 1
    if windows < 1:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    # Hash of every piece by doubling: two halves make a whole.
    value = (data.astype(np.uint64) + np.uint64(1)) * _BASE
    span = 1
    while span < PIECE:
        value = value ^ (value >> np.uint64(31))
        value = value[: len(value) - span] * np.uint64(0xBF58476D1CE4E5B9) + value[span:]
        span *= 2
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    value ^= value >> np.uint64(32)
    # The smallest of each window by doubling; the place in the low bits settles ties to the left.
    least = value & ~_PLACE | np.arange(pieces, dtype=np.uint64)
    places, span = length - PIECE + 1, 1
    while 2 * span <= places:
        least = np.minimum(least[: len(least) - span], least[span:])
        span *= 2
    least = np.minimum(least[:windows], least[places - span : places - span + windows])
    place = (least & _PLACE).astype(np.int64)
    text = np.repeat(np.arange(len(texts)), sizes)[:windows]
    inside = np.flatnonzero(np.arange(windows) + length <= ends[text])
    if not len(inside):
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    text, place = text[inside], place[inside]
    new = np.flatnonzero((np.diff(place) != 0) | (np.diff(text) != 0)) + 1
    first, last = np.append(0, new), np.append(new, len(inside)) - 1
    before = (ends - sizes)[text[first]]
    return text[first], place[first] - before, inside[first] - before, inside[last] - before, value[place[first]]


def _slices(batch: pa.RecordBatch) -> Iterator[tuple[int, list[bytes]]]:
    """Rows of a batch in runs of a few megabytes."""
    texts = [t or b"" for t in batch.column("bytes").to_pylist()]
    first = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text) > _SLICE:
            yield first, texts[first:i]
            first, held = i, 0
        held += len(text)
    if texts:
        yield first, texts[first:]


def _anchor_hashes(length: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in _slices(batch):
                text, *_, hashed = anchors(texts, length)
                rows = pa.array(text + first)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_1").take(rows), batch.column("row_2").take(rows), pa.array(hashed.view(np.int64))],
                    ["row_1", "row_2", "anchor"])

    return run


_CONTEXTS = "row_1 long, row_2 long, anchor long, place long, near int, far int, suffix binary, before binary"


def _contexts(length: int, wanted_anchors: str):
    """Text around the anchors in a column; ``near`` and ``far`` are how long before them windows start."""
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column(wanted_anchors).to_pylist()
            for first, texts in _slices(batch):
                *found, hashed = anchors(texts, length)
                rows = zip(*(c.tolist() for c in found), hashed.view(np.int64).tolist(), strict=True)
                known = [set(w) for w in wanted[first : first + len(texts)]]
                rows = [r for r in rows if r[4] in known[r[0]]]
                if not rows:
                    continue
                text, place, start, stop, hashed = zip(*rows, strict=True)
                at = pa.array([first + t for t in text])
                yield pa.RecordBatch.from_arrays([
                    batch.column("row_1").take(at), batch.column("row_2").take(at), pa.array(hashed, pa.int64()),
                    pa.array(place, pa.int64()), pa.array([p - b for p, b in zip(place, stop, strict=True)], pa.int32()),
                    pa.array([p - a for p, a in zip(place, start, strict=True)], pa.int32()),
                    pa.array([texts[t][p : b + length] for t, p, b in zip(text, place, stop, strict=True)], pa.binary()),
                    # Backwards, so that what stands next to the anchor comes first.
                    pa.array([texts[t][a:p][::-1] for t, p, a in zip(text, place, start, strict=True)], pa.binary()),
                ], [f.split()[0] for f in _CONTEXTS.split(", ")])

    return run


def _shared_prefixes(texts: list[bytes], width: int) -> np.ndarray:
    """How many first bytes each text has in common with the one before it."""
    filled = np.frombuffer(b"".join(t.ljust(width, b"\0") for t in texts), np.uint8).reshape(len(texts), width)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    differ = filled[1:] != filled[:-1]
    shared = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    return np.append(0, np.minimum(shared, np.minimum(sizes[1:], sizes[:-1])))


def shared_windows(anchor: np.ndarray, suffix: list[bytes], before: list[bytes], near: np.ndarray, far: np.ndarray,
                   length: int) -> np.ndarray:
    """Which windows occur twice: a row for each context, a column for each distance before its anchor.

    Contexts come sorted by anchor and suffix.
    """
    count, reach = len(anchor), length - PIECE + 1
    new = np.append(True, anchor[1:] != anchor[:-1])
    right = np.where(new, -1, _shared_prefixes(suffix, length))
    order = np.array(sorted(range(count), key=lambda i: (anchor[i], before[i])))
    left = np.where(np.append(True, anchor[order][1:] != anchor[order][:-1]), -1,
                    _shared_prefixes([before[i] for i in order], reach))
    twice = np.zeros((count, reach), bool)
    group = np.empty(count, np.int64)
    for distance in range(reach):
        live = np.flatnonzero((near <= distance) & (far >= distance))
        if len(live) < 2:
            continue
        # Equal text after and before the anchor, as far as this window goes, makes equal numbers.
        group[order] = np.cumsum(left < distance)
        both = np.cumsum(right < length - distance)[live] * (count + 1) + group[live]
        sort = np.argsort(both, kind="stable")
        same = np.append(False, both[sort][1:] == both[sort][:-1])
        twice[live[sort], distance] = same | np.append(same[1:], False)
    return twice


def _find(length: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def work(rows: pa.Table) -> pa.RecordBatch:
            value = {c: rows.column(c).to_numpy() for c in ("anchor", "place", "near", "far")}
            twice = shared_windows(value["anchor"], rows.column("suffix").to_pylist(), rows.column("before").to_pylist(),
                                   value["near"], value["far"], length)
            edge = np.diff(np.pad(twice, ((0, 0), (1, 1))).astype(np.int8), axis=1)
            at, low = np.nonzero(edge == 1)
            high = np.nonzero(edge == -1)[1] - 1
            place = value["place"][at]
            return pa.RecordBatch.from_arrays(
                [rows.column("row_1").take(pa.array(at)).combine_chunks(), rows.column("row_2").take(pa.array(at)).combine_chunks(),
                 pa.array(place - high), pa.array(place - low + length)], ["row_1", "row_2", "start", "stop"])

        for batch in batches:
            for first in range(0, batch.num_rows, 20_000):
                rows = pa.Table.from_batches([batch.slice(first, 20_000)])
                rows = rows if rest is None else pa.concat_tables([rest, rows])
                anchor = rows.column("anchor").to_numpy()
                # The last anchor's contexts may go on.
                last = int(np.searchsorted(anchor, anchor[-1]))
                if last:
                    yield work(rows.slice(0, last).combine_chunks())
                rest = rows.slice(last)
        if rest is not None:
            yield work(rest.combine_chunks())

    return run


def _window_hashes(length: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            near, far = (batch.column(c).to_numpy() for c in ("near", "far"))
            texts = [b[::-1] + s for b, s in zip(*(batch.column(c).to_pylist() for c in ("before", "suffix")), strict=True)]
            # The first window starts furthest before the anchor.
            hashes = [xxhash.xxh3_128_digest(t[i : i + length]) for t in texts for i in range(len(t) - length + 1)]
            at = pa.array(np.repeat(np.arange(len(texts)), far - near + 1))
            distance = np.concatenate([np.arange(f, n - 1, -1) for n, f in zip(near, far, strict=True)])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c).take(at) for c in ("text_1", "text_2", "times")), pa.array(distance, pa.int32()),
                 pa.array(hashes, pa.binary())], ["text_1", "text_2", "times", "distance", "window"])

    return run


def _spans_at_frequent_anchors(texts: DataFrame, length: int) -> DataFrame:
    """Repeated windows of anchors with any number of places: (row_1, row_2, start, stop)."""
    text_1, text_2 = row_key("near", "far", "suffix", "before")
    contexts = stored(
        texts.where(F.size("frequent") > 0).mapInArrow(_contexts(length, "frequent"), _CONTEXTS)
        .withColumns({"text_1": text_1, "text_2": text_2}),
        "frequent-contexts",
    )
    key = ["text_1", "text_2"]
    merged = contexts.groupBy(*key).agg(
        F.count("*").alias("times"), *[F.first(c).alias(c) for c in ("near", "far", "suffix", "before")])
    windows = stored(
        merged.mapInArrow(_window_hashes(length), "text_1 long, text_2 long, times long, distance int, window binary"),
        "frequent-windows",
    )
    again = stored(
        windows.groupBy("window").agg(F.sum("times").alias("times")).where("times > 1").select("window"),
        "repeated-windows",
    )
    # Distances that follow each other differ from their rank by the same number.
    rank = F.row_number().over(Window.partitionBy(*key).orderBy("distance"))
    runs = stored(
        windows.join(again, "window").withColumn("run", F.col("distance") - rank).groupBy(*key, "run")
        .agg(F.min("distance").alias("low"), F.max("distance").alias("high")),
        "frequent-runs",
    )
    return contexts.select("row_1", "row_2", "place", *key).join(runs, key).select(
        "row_1", "row_2", (F.col("place") - F.col("high")).alias("start"), (F.col("place") - F.col("low") + length).alias("stop"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept, spans = [], []
        for data, found in zip(batch.column("bytes").to_pylist(), batch.column("found").to_pylist(), strict=True):
            merged: list[list[int]] = []
            for start, stop in ((f["start"], f["stop"]) for f in found or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], stop)
                else:
                    merged.append([start, stop])
            edges = [0, *(x for span in merged for x in span), len(data)]
            kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            spans.append([{"start": a, "stop": b} for a, b in merged])
        yield pa.RecordBatch.from_arrays(
            [batch.column("row_1"), batch.column("row_2"), pa.array(kept, pa.binary()),
             pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())])))],
            ["row_1", "row_2", "kept", "spans"])


def repeated_passages(docs: DataFrame, length: int = 400) -> DataFrame:
    """Documents that hold a passage of ``length`` bytes which also starts anywhere else.

    Texts are taken as UTF-8 bytes; passages do not cross documents but may overlap
    within one.  Returns ``row_1`` and ``row_2`` (the row's ``row_key`` of doc_id and
    text), ``spans`` (removed runs: start, stop) and ``kept`` (the bytes around them).
    Null, empty and short texts have no passages.  Repeated rows are documents of
    their own, so a long text that is there twice is removed whole.
    """
    row_1, row_2 = row_key("doc_id", "text")
    rows = docs.select(row_1.alias("row_1"), row_2.alias("row_2"), F.col("text").cast("binary").alias("bytes")).where(
        F.octet_length("text") >= length)
    key = ["row_1", "row_2"]
    found = stored(rows.mapInArrow(_anchor_hashes(length), "row_1 long, row_2 long, anchor long"), "anchors")
    # Stored, so that Spark can split the join where an anchor has many rows.
    again = stored(found.groupBy("anchor").agg(F.count("*").alias("times")).where("times > 1"), "repeated-anchors")
    wanted = found.join(again, "anchor").groupBy(*key).agg(
        F.collect_set(F.when(F.col("times") <= MANY, F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(F.col("times") > MANY, F.col("anchor"))).alias("frequent"))
    texts = stored(rows.join(wanted, key), "texts-with-repeats")
    contexts = texts.where(F.size("anchors") > 0).mapInArrow(_contexts(length, "anchors"), _CONTEXTS)
    ordered = contexts.repartition("anchor").sortWithinPartitions("anchor", "suffix")
    spans = ordered.mapInArrow(_find(length), "row_1 long, row_2 long, start long, stop long")
    spans = spans.unionAll(_spans_at_frequent_anchors(texts, length))
    spans = spans.distinct().groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("found"))
    return texts.select(*key, "bytes").join(spans, key).mapInArrow(
        _cut, "row_1 long, row_2 long, kept binary, spans array<struct<start: long, stop: long>>")
