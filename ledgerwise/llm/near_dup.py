"""Near-duplicate documents by MinHash, banding and star-shaped connected components.

Documents are compared by their sets of word shingles.  Equal sets are merged into
one class first, so thousands of copies cost as much as one text.  Classes that
agree on a band of minima meet in a bucket, where each is compared with the most
central member only.  What is still in different groups after that meets again:
pair by pair in small buckets, by the rarest shingles in large ones, which no pair
at the threshold can miss.  Signatures sort out most false candidates, the full
sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import freeing_memory, stored
from ledgerwise.llm.components import connected_components

BANDS = 32
ROWS = 5
# Buckets of up to this many members are compared pair by pair.
SMALL_BUCKET = 16
# Shingles are counted in so many slots; those that share one count as equally frequent.
SLOTS = 1 << 20

_RNG = np.random.default_rng(20)
_A = _RNG.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64) | np.uint64(1)
_B = _RNG.integers(0, 2**64, BANDS * ROWS, dtype=np.uint64)
_MIX = _RNG.integers(0, 2**64, 64, dtype=np.uint64) | np.uint64(1)


def shingle_hashes(text: str | None, size: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of non-white-space with A-Z lower-cased.  A text of fewer words
    than ``size`` is one shingle; a text without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    ids = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    span = min(size, len(ids))
    out = np.full(len(ids) - span + 1, span, np.uint64)
    for i in range(span):
        # A multiplier for each place keeps the words' order.
        out = (out ^ (out >> np.uint64(29))) * _MIX[i] + ids[i : len(ids) - span + 1 + i]
    return np.unique((out ^ (out >> np.uint64(32))) * _MIX[-1])


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of every universal hash function over the shingles."""
    low = np.full(len(_A), 2**32 - 1, np.uint64)
    x = shingles >> np.uint64(32)
    for start in range(0, len(x), 4096):
        hashed = (_A[:, None] * x[None, start : start + 4096] + _B[:, None]) >> np.uint64(32)
        np.minimum(low, hashed.min(axis=1), out=low)
    return low


def _band_keys(low: np.ndarray) -> np.ndarray:
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for column in low.reshape(BANDS, ROWS).T:
        keys = (keys ^ (keys >> np.uint64(31))) * _MIX[-2] + column
    return ((keys ^ (keys >> np.uint64(32))) * _MIX[-3]).view(np.int64)


def _signatures(size: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            counts, sets, signatures, bands = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_hashes(text.as_py(), size)
                counts.append(len(shingles))
                if len(shingles):
                    low = minima(shingles)
                    sets.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                    signatures.append((low & np.uint64(255)).astype(np.uint8).tobytes())
                    bands.append(_band_keys(low))
                else:
                    sets.append(None)
                    signatures.append(None)
                    bands.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(sets, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "signature", "bands"],
            )

    return run


def _full_sets(size: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                sets = [shingle_hashes(t.as_py(), size) for t in batch.column("text").slice(start, 500)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary()),
                     pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["set_id", "shingles"],
                )

    return run


def _agreeing(pairs: DataFrame, classes: DataFrame, least: int) -> DataFrame:
    """Pairs (a, b) whose signatures agree in at least ``least`` places."""
    side = classes.select("rep", "set_id", "signature")
    both = (
        pairs.join(side.toDF("a", "set_a", "signature_a"), "a").join(side.toDF("b", "set_b", "signature_b"), "b")
    )

    def agreement(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for left, right in columns:
            sides = (np.frombuffer(b"".join(s.to_pylist()), np.uint8).reshape(len(s), -1) for s in (left, right))
            yield pa.array((next(sides) == next(sides)).sum(axis=1) if len(left) else [], pa.int32())

    agreement.__annotations__ = {"columns": Iterator[tuple[pa.Array, pa.Array]], "return": Iterator[pa.Array]}
    agree = F.arrow_udf(agreement, "int")
    return both.where(agree("signature_a", "signature_b") >= least).select("a", "b", "set_a", "set_b")


def _confirmed(pairs: DataFrame, docs: DataFrame, classes: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs whose full shingle sets overlap by at least ``percent``."""
    pairs = stored(pairs, "candidate-pairs")
    wanted = pairs.select(F.col("a").alias("doc_id")).unionAll(pairs.select("b")).distinct()
    sets = stored(
        docs.select("doc_id", "text").join(wanted, "doc_id", "left_semi").select("text")
        .mapInArrow(_full_sets(size), "set_id binary, shingles array<long>").dropDuplicates(["set_id"]),
        "shingle-sets",
    )
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    union = F.size("shingles_a") + F.size("shingles_b") - common
    return (
        pairs.join(sets.toDF("set_b", "shingles_b"), "set_b").join(sets.toDF("set_a", "shingles_a"), "set_a")
        .where(F.lit(100) * common >= F.lit(percent) * union).select("a", "b")
    )


def _slot_counts(size: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                # A set may hold several shingles of one slot.
                np.add.at(counts, shingle_hashes(text.as_py(), size) % np.uint64(SLOTS), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], ["slot", "times"])

    return run


def rarest(shingles: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The rarest shingles of a set and their places, as many as a set that overlaps by ``percent`` can't all lack.

    Shingles that no other set holds are left out, but keep their places.
    """
    times = counts[shingles % np.uint64(SLOTS)]
    order = np.lexsort((shingles, times))[: len(shingles) + 1 - -(-percent * len(shingles) // 100)]
    places = np.flatnonzero(times[order] > 1)
    return shingles[order[places]], places


def _rare_shingles(size: int, percent: int, counts: np.ndarray):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(i, 1000) for whole in batches for i in range(0, whole.num_rows, 1000)):
            sets = [shingle_hashes(text.as_py(), size) for text in batch.column("text")]
            found = [rarest(s, counts, percent) for s in sets]
            row = np.repeat(np.arange(len(sets)), [len(places) for _, places in found])
            sizes = np.array([len(s) for s in sets], np.int64)
            shingle, place = (np.concatenate([np.zeros(0, kind), *column]) for kind, column in
                              zip((np.uint64, np.int64), zip(*found, strict=True), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row)), batch.column("component").take(pa.array(row)),
                 pa.array(shingle.view(np.int64)), pa.array(sizes[row] - place), pa.array(sizes[row])],
                ["doc_id", "component", "shingle", "rest", "size"])

    return run


def _sharing_rare_shingles(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different components, among them all that overlap by ``percent`` or more.

    In one order of all shingles, from rare to frequent, two such sets share one of
    their first, and enough shingles follow it in both.
    """
    counts = np.zeros(SLOTS, np.int64)
    found = texts.mapInArrow(_slot_counts(size), "slot long, times long").groupBy("slot").agg(F.sum("times").alias("times"))
    # At most a row for each slot, whatever the corpus.
    table = found.where("times > 1").toArrow()
    counts[table.column("slot").to_numpy()] = table.column("times").to_numpy()
    rare = stored(
        texts.mapInArrow(_rare_shingles(size, percent, counts),
                         "doc_id long, component long, shingle long, rest long, size long"),
        "rare-shingles",
    )
    other = rare.toDF("b", "component_b", "shingle", "rest_b", "size_b")
    enough = F.least("rest", "rest_b") * (100 + percent) >= (F.col("size") + F.col("size_b")) * percent
    return (
        rare.withColumnRenamed("doc_id", "a").join(other, "shingle")
        .where((F.col("component") < F.col("component_b")) & enough).select("a", "b")
    )


def _across_groups(slots: DataFrame, docs: DataFrame, groups: DataFrame, size: int, percent: int) -> DataFrame:
    """Candidate pairs (a, b) that share a bucket and are not connected yet.

    Small buckets are compared completely.  Members of larger ones meet if they share
    a rare shingle, so that the pairs do not grow with the square of a bucket.
    """
    grouped = slots.join(groups.withColumnRenamed("node", "rep"), "rep", "left").withColumn(
        "component", F.coalesce("component", "rep"))
    mixed = (
        grouped.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        .where("low != high").select("bucket")
    )
    left = stored(grouped.join(mixed, "bucket"), "open-members")
    small = left.where(F.col("members") <= SMALL_BUCKET)
    other = small.select(F.col("rep").alias("b"), F.col("component").alias("component_b"), "bucket")
    every = small.withColumnRenamed("rep", "a").join(other, "bucket").where("component < component_b").select("a", "b")
    large = left.where(F.col("members") > SMALL_BUCKET).select(F.col("rep").alias("doc_id"), "component").distinct()
    texts = stored(docs.join(large, "doc_id"), "open-texts")
    return every.unionAll(_sharing_rare_shingles(texts, size, percent))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets overlap by ``percent`` or more, directly or in a chain.

    Returns one row per input row: ``doc_id``, ``n_shingles`` (set size),
    ``component_id`` (smallest doc_id of the group) and ``kept`` (whether the row is
    that document).  Null texts and texts without words link with nothing.  Rows
    that repeat a doc_id are one document with several texts.  Rows without a
    doc_id are kept, with a null component unless they copy another document.
    Other columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    rows = stored(
        docs.mapInArrow(_signatures(shingle_words),
                        "doc_id long, n_shingles long, set_id binary, signature binary, bands array<long>"),
        "signatures",
    )
    classes = stored(
        rows.where("set_id IS NOT NULL AND doc_id IS NOT NULL").groupBy("set_id")
        .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature"), F.first("bands").alias("bands")),
        "shingle-classes",
    )
    slots = classes.select("rep", F.explode("bands").alias("bucket"))
    shared = slots.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1")
    slots = stored(slots.join(shared, "bucket"), "bucket-members")
    # The member that meets most others is the best centre of a star.
    central = slots.groupBy("rep").agg(F.sum("members").alias("weight"))
    slots = slots.join(central, "rep")
    centres = slots.groupBy("bucket").agg(F.max(F.struct("weight", F.negative("rep").alias("rep"))).alias("top"))
    centres = stored(centres.select("bucket", F.negative("top.rep").alias("centre")), "bucket-centres")
    least = int(BANDS * ROWS * (percent / 100 - 0.2))

    def links(pairs: DataFrame) -> DataFrame:
        ordered = pairs.where("a != b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        return _confirmed(_agreeing(ordered.distinct(), classes, least), docs, classes, shingle_words, percent)

    slots = slots.select("bucket", "rep", "members")
    stars = stored(links(slots.join(centres, "bucket").select(F.col("rep").alias("a"), F.col("centre").alias("b"))),
                   "star-links")
    groups = connected_components(stars, "a", "b")

    further = stored(links(_across_groups(slots, docs, groups, shingle_words, percent)), "further-links")
    groups = connected_components(stars.unionAll(further), "a", "b")

    by_set = classes.select("set_id", "rep").join(groups.withColumnRenamed("node", "rep"), "rep", "left").select(
        "set_id", F.coalesce("component", "rep").alias("component"))
    component = F.coalesce("component", "doc_id")
    return rows.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Keep one document, the one with the smallest doc_id, of every near-duplicate group."""
    gone = near_duplicates(docs, shingle_words, percent).where("NOT kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
