"""Write a tokenised corpus to compact files in document order, and read it back.

A file is a sequence of frames, one row each.  A frame holds whole documents: their
ids and token counts, and a payload that starts with ``TKF1`` and the number of
blocks, then has a table of every block's token count, coded size and checksum, and
then the coded blocks.  Every block is coded on its own, so a damaged one costs no
other, and its checksum tells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm import range_coder
from ledgerwise.llm.common import freeing_memory
from ledgerwise.llm.tokens import cached_tokenizer, text_slices

MAGIC = b"TKF1"
FRAME_IDS = 1 << 16
# Tokens coded at once; more keep numpy busier and take more memory.
BATCH_IDS = 1 << 22
FRAMES = "part int, frame int, n_ids long, doc_ids array<long>, sizes array<long>, payload binary"


def pack_frames(frames: list[np.ndarray]) -> list[bytes]:
    """Payloads of the frames' ids."""
    step = range_coder.BLOCK
    blocks = [[ids[i : i + step] for i in range(0, len(ids), step)] for ids in frames]
    coded = iter(range_coder.encode([block for own in blocks for block in own]))
    out = []
    for own in blocks:
        data = [next(coded) for _ in own]
        table = np.array([(len(b), len(d), range_coder.checksum(b)) for b, d in zip(own, data, strict=True)], "<u4")
        out.append(MAGIC + np.array([len(own)], "<u4").tobytes() + table.tobytes() + b"".join(data))
    return out


def unpack_frames(payloads: list[bytes]) -> list[np.ndarray]:
    """The ids of every payload; raises ValueError where a checksum does not fit."""
    tables, coded = [], []
    for payload in payloads:
        if payload[:4] != MAGIC:
            raise ValueError("not a frame of token ids")
        blocks = int(np.frombuffer(payload, "<u4", 1, 4)[0])
        table = np.frombuffer(payload, "<u4", 3 * blocks, 8).reshape(-1, 3)
        at = 8 + 12 * blocks
        for size in table[:, 1].tolist():
            coded.append(payload[at : at + size])
            at += size
        tables.append(table)
    counts = [int(n) for table in tables for n in table[:, 0]]
    blocks = iter(range_coder.decode(coded, counts))
    out = []
    for table in tables:
        own = [next(blocks) for _ in table]
        if any(range_coder.checksum(b) != check for b, check in zip(own, table[:, 2].tolist(), strict=True)):
            raise ValueError("damaged block of token ids")
        out.append(np.concatenate(own) if own else np.zeros(0, np.uint32))
    return out


def _write(tokenizer_path: str, end_id: int):
    @freeing_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        tokenizer, part, written = cached_tokenizer(tokenizer_path), TaskContext.get().partitionId(), 0
        end = np.array([end_id], np.uint32)
        docs: list[list] = [[]]  # the documents of every frame
        ids: list[list] = [[]]
        held = own = 0

        def flush() -> pa.RecordBatch:
            nonlocal docs, ids, held, own, written
            full = [np.concatenate(frame) for frame in ids if frame]
            docs = [frame for frame in docs if frame]
            columns = [
                pa.array([part] * len(full), pa.int32()), pa.array(range(written, written + len(full)), pa.int32()),
                pa.array(map(len, full), pa.int64()), pa.array(docs, pa.list_(pa.int64())),
                pa.array([[len(x) for x in frame] for frame in ids if frame], pa.list_(pa.int64())),
                pa.array(pack_frames(full), pa.binary())]
            written += len(full)
            docs, ids, held, own = [[]], [[]], 0, 0
            return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in FRAMES.split(", ")])

        for batch in batches:
            for first, size in text_slices(batch.column("text")):
                part_rows = batch.slice(first, size)
                found_ids = tokenizer.encode(part_rows.column("text"))
                for doc_id, found in zip(part_rows.column("doc_id").to_pylist(), found_ids, strict=True):
                    found = np.append(found, end)
                    docs[-1].append(doc_id)
                    ids[-1].append(found)
                    own += len(found)
                    held += len(found)
                    if own >= FRAME_IDS:
                        docs.append([])
                        ids.append([])
                        own = 0
                    if held >= BATCH_IDS:
                        yield flush()
        if held:
            yield flush()

    return run


def write_tokens(docs: DataFrame, path: str, tokenizer_path: str, end_id: int) -> None:
    """Write every document's token ids and ``end_id``, in ascending order of ``doc_id``.

    Null texts are empty, a null doc_id comes first, repeated rows are written each.
    For tokenizers of up to 65,536 ids.
    """
    ordered = docs.select("doc_id", "text").orderBy("doc_id")
    ordered.mapInArrow(_write(tokenizer_path, end_id), FRAMES).write.option("compression", "none").parquet(path)


@freeing_memory
def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.cumsum(batch.column("n_ids").to_numpy())
        # Frames are decoded together up to the size that they were coded in.
        edges = np.searchsorted(sizes, np.arange(BATCH_IDS, (sizes[-1] if len(sizes) else 0) + BATCH_IDS, BATCH_IDS))
        first = 0
        for last in np.minimum(edges + 1, batch.num_rows).tolist():
            if last <= first:
                continue
            part = batch.slice(first, last - first)
            first = last
            rows: list[tuple] = []
            for frame, ids in zip(part.select(["part", "frame", "doc_ids", "sizes"]).to_pylist(),
                                  unpack_frames(part.column("payload").to_pylist()), strict=True):
                start = 0
                for doc_id, size in zip(frame["doc_ids"], frame["sizes"], strict=True):
                    own = ids[start : start + size].astype("<u4").tobytes()
                    rows.append((frame["part"], frame["frame"], doc_id, start, size, own))
                    start += size
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                ["part", "frame", "doc_id", "within", "n_tokens", "ids"])


def read_tokens(files: DataFrame) -> DataFrame:
    """Documents (doc_id, start, n_tokens, ids) of written files, ``start`` counted over the whole corpus."""
    frames = files.select("part", "frame", "n_ids")
    parts = frames.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n_ids").over(earlier.orderBy("part")), F.lit(0)).alias("part_start"))
    inside = earlier.partitionBy("part").orderBy("frame")
    frames = frames.select("part", "frame", F.coalesce(F.sum("n_ids").over(inside), F.lit(0)).alias("frame_start"))
    docs = files.mapInArrow(_read, "part int, frame int, doc_id long, within long, n_tokens long, ids binary")
    return docs.join(frames.join(parts, "part"), ["part", "frame"]).select(
        "doc_id", (F.col("part_start") + F.col("frame_start") + F.col("within")).alias("start"), "n_tokens", "ids")
