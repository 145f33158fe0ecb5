"""Near-duplicate embeddings by iterative quantisation and multi-index hashing.

A rotation learned on a sample turns every vector into a balanced binary code.  The
code is cut into substrings with one hash table each; vectors meet where a
substring is equal or differs in one bit, and the original vectors decide.  Equal
vectors are merged first, and crowded buckets are compared in blocks, so no group
has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import row_key, stored
from ledgerwise.llm.components import connected_components

TABLE_BITS = 16
# A bucket with more entries is compared block by block.
BLOCK = 2000


def learn_rotation(sample: np.ndarray, rounds: int = 50, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Centre and rotation (dimensions x bits) under which signs lose least of the sample."""
    centre = sample.mean(axis=0)
    moved = sample - centre
    bits = min(64, sample.shape[1])
    _, axes = np.linalg.eigh(moved.T @ moved)
    axes = axes[:, ::-1][:, :bits]
    projected = moved @ axes
    turn = np.linalg.qr(np.random.default_rng(seed).normal(size=(bits, bits)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.where(projected @ turn >= 0, 1.0, -1.0).T @ projected)
        turn = (left @ right).T
    return centre, axes @ turn


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Unit vectors in double precision, shorter ones filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    # Scaling by the largest value first keeps squares of extreme values finite.
    out /= np.abs(out).max(axis=1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _entries(centre: np.ndarray, rotation: np.ndarray):
    """Code of every vector, and the table slots where it stays or visits."""
    width, bits = rotation.shape
    starts = range(0, bits, TABLE_BITS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            signs = (_matrix(batch.column("vector"), width) - centre) @ rotation >= 0
            code = (signs.astype(np.uint64) << np.arange(bits, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
            rows, tables, keys, home = [], [], [], []
            for table, start in enumerate(starts):
                own = (code >> np.uint64(start)) & np.uint64(2**TABLE_BITS - 1)
                for bit in [None, *range(min(TABLE_BITS, bits - start))]:
                    # Visiting only the smaller key makes every pair meet once.
                    at = np.arange(len(own)) if bit is None else np.flatnonzero(own >> np.uint64(bit) & np.uint64(1))
                    rows.append(at)
                    tables.append(np.full(len(at), table))
                    keys.append(own[at] ^ np.uint64(0 if bit is None else 1 << bit))
                    home.append(np.full(len(at), bit is None))
            at = np.concatenate(rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(at)) for c in ("rep", "label", "size")]
                + [pa.array(code[at].view(np.int64)), pa.array(np.concatenate(tables), pa.int32()),
                   pa.array(np.concatenate(keys).astype(np.int32)), pa.array(np.concatenate(home))],
                ["rep", "label", "size", "code", "table", "slot", "home"])

    return run


def _compare(width: int, least: float):
    """Links within sorted buckets: for every vector its linked copies and the smallest vector it reaches."""
    def bucket(rep, copies, code, table, home, block, mixed, unit):
        near = unit @ unit.T >= least
        near &= home[:, None] | home[None, :]
        if mixed:
            near &= block[:, None] != block[None, :]
        np.fill_diagonal(near, False)
        a, b = np.nonzero(near)
        if not len(a):
            return None
        # A pair counts in the first table where it meets.
        differ, first = code[a] ^ code[b], np.ones(len(a), bool)
        for earlier in range(table):
            part = differ >> np.uint64(earlier * TABLE_BITS) & np.uint64(2**TABLE_BITS - 1)
            first &= (part & (part - np.uint64(1))) * (part > 0) != 0
        links = np.bincount(a, copies[b] * first, len(rep)).astype(np.int64)
        root = rep.copy()
        while True:
            lower = root.copy()
            np.minimum.at(lower, a, root[b])
            if (lower == root).all():
                break
            root = lower
        touched = np.unique(a)
        return rep[touched], links[touched], root[touched]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: pa.Table | None = None

        def work(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            rows = rows.combine_chunks()
            value = {c: rows.column(c).to_numpy() for c in ("bucket", "rep", "copies", "table", "home", "block", "mixed")}
            code = rows.column("code").to_numpy().view(np.uint64)
            unit = _matrix(rows.column("vector").combine_chunks(), width)
            edges = np.flatnonzero(np.diff(value["bucket"])) + 1
            found = []
            for i, j in zip(np.append(0, edges), np.append(edges, rows.num_rows), strict=True):
                if j - i > 1:
                    found.append(bucket(value["rep"][i:j], value["copies"][i:j], code[i:j], int(value["table"][i]),
                                        value["home"][i:j], value["block"][i:j], bool(value["mixed"][i]), unit[i:j]))
            found = [f for f in found if f]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["rep", "links", "root"])

        for batch in batches:
            if not batch.num_rows:
                continue
            rows = pa.Table.from_batches([batch])
            rows = rows if rest is None else pa.concat_tables([rest, rows])
            buckets = rows.column("bucket").to_numpy()
            # The last bucket may go on in the next batch.
            last = int(np.flatnonzero(buckets != buckets[-1])[-1]) + 1 if (buckets != buckets[-1]).any() else 0
            if last:
                yield from work(rows.slice(0, last))
            rest = rows.slice(last)
        if rest is not None:
            yield from work(rest)

    return run


def close_vectors(vectors: DataFrame, least: float = 0.98, sample_rows: int = 20_000) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``least``.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``.  Returns per row ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest vec_id
    reachable by links) and ``kept`` (whether the row is that vector).  Vectors that
    are null, empty, zero or hold null or non-finite numbers, and rows without a label
    or id, link with nothing; vectors of different lengths do not link.  Repeated
    rows count as vectors of their own.  The rotation is learned on ``sample_rows``
    vectors at most; all vectors are indexed.  Close pairs whose codes differ by two
    or more bits in every substring are missed.
    """
    value = F.col("embedding")
    finite = F.forall(value, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    first, second = row_key("label", "embedding")
    rows = vectors.select("vec_id", F.when(usable, first).alias("key_1"), F.when(usable, second).alias("key_2"))
    classes = stored(
        vectors.where(usable).groupBy(first.alias("key_1"), second.alias("key_2")).agg(
            F.min("vec_id").alias("rep"), F.count("*").alias("copies"),
            F.first("label").alias("label"), F.first("embedding").alias("vector"))
        .withColumn("size", F.size("vector")),
        "vector-classes")
    sample = classes.orderBy(F.xxhash64("rep")).limit(sample_rows).select("vector").toArrow()
    width = classes.agg(F.max("size")).first()[0]
    spark = vectors.sparkSession
    if width:
        units = _matrix(sample.column("vector").combine_chunks(), width)
        slots = stored(
            classes.select("rep", "label", "size", "vector").mapInArrow(
                _entries(*learn_rotation(units)),
                f"rep long, label {dict(vectors.dtypes)['label']}, size int, code long, table int, slot int, home boolean"),
            "code-slots")
        place = ["label", "size", "table", "slot"]
        crowds = slots.groupBy(*place).agg(F.count("*").alias("entries"), F.count_if("home").alias("residents")).where(
            "entries > 1 AND residents > 0")
        blocks = F.ceil(F.col("entries") / BLOCK).cast("int")
        met = slots.join(crowds, place).withColumns({"blocks": blocks, "block": F.pmod(F.xxhash64("rep"), blocks)})
        met = met.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        pair = F.least("block", "other"), F.greatest("block", "other")
        met = met.select("rep", "code", "table", "home", "block", (pair[0] != pair[1]).alias("mixed"),
                         F.xxhash64(*place, *pair).alias("bucket"))
        ready = met.join(classes.select("rep", "copies", "vector"), "rep").repartition("bucket").sortWithinPartitions("bucket")
        found = stored(ready.mapInArrow(_compare(width, least), "rep long, links long, root long"), "vector-links")
    else:
        found = spark.createDataFrame([], "rep long, links long, root long")
    links = found.groupBy("rep").agg(F.sum("links").alias("links"))
    groups = connected_components(found, "rep", "root").withColumnRenamed("node", "rep")
    known = classes.select("key_1", "key_2", "rep", "copies").join(links, "rep", "left").join(groups, "rep", "left")
    component = F.coalesce("component", "rep", "vec_id")
    return rows.join(known, ["key_1", "key_2"], "left").select(
        "vec_id", F.coalesce(F.col("copies") - 1 + F.coalesce("links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
