"""Remove lines that many documents share, with an incremental index of line hashes.

The index is a log-structured set of sorted runs.  A run holds line hashes and
the number of documents that each was found in.  Every new batch of documents is
merged against the runs: hashes already known to be common are left out, the rest
become a new run at level 0.  When a level is full its runs are compacted into one
run of the next level, so a corpus of any length is held in few sorted runs.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm.common import WHITE_SPACE, ascii_lower, row_key, stored
from ledgerwise.sources.workspace import fresh_dir

HASH = ["line_hash_1", "line_hash_2"]
ROW = ["__line_row_1", "__line_row_2"]


class LineRuns:
    """Levelled sorted runs of (line hash, documents) under one shared folder.

    ``levels[i]`` lists the paths of the live runs of level ``i``.  Pass the
    ``levels`` of an earlier session to go on with its runs.
    """

    def __init__(self, spark: SparkSession, folder: str, fan_in: int = 3, levels: list[list[str]] | None = None):
        self.spark = spark
        self.folder = folder
        self.fan_in = fan_in
        self.levels = [list(level) for level in levels or []]

    def _write(self, counts: DataFrame, level: int) -> None:
        # A name of its own, so that later sessions can go on in the same folder.
        path = f"{self.folder}/level-{level}-run-{uuid.uuid4().hex}"
        counts.sortWithinPartitions(*HASH).write.parquet(path)
        while len(self.levels) <= level:
            self.levels.append([])
        self.levels[level].append(path)

    def counts(self, paths: list[str] | None = None) -> DataFrame | None:
        """Documents per line hash over the given runs, by default all live ones."""
        paths = [p for level in self.levels for p in level] if paths is None else paths
        if not paths:
            return None
        runs = reduce(DataFrame.unionAll, [self.spark.read.parquet(p) for p in paths])
        return runs.groupBy(*HASH).agg(F.sum("documents").alias("documents"))

    def common(self, min_docs: int) -> DataFrame | None:
        counts = self.counts()
        return None if counts is None else counts.where(F.col("documents") >= min_docs).select(*HASH)

    def add(self, lines: DataFrame, min_docs: int) -> None:
        """Add a batch of (line hash, row hash) rows that no earlier batch held."""
        new = lines.select(*HASH, *ROW).distinct().groupBy(*HASH).agg(F.count("*").alias("documents"))
        known = self.common(min_docs)
        if known is not None:
            new = new.join(known.hint("merge"), HASH, "left_anti")
        self._write(new, 0)
        level = 0
        while len(self.levels[level]) >= self.fan_in:
            full, self.levels[level] = self.levels[level], []
            self._write(self.counts(full), level + 1)
            level += 1


def dedup_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, batches: int = 3,
                runs: LineRuns | None = None) -> DataFrame:
    """Drop every line whose key is found in at least ``min_docs`` documents.

    A line's key is the line without white space at both ends and with A-Z in lower
    case; keys shorter than ``min_chars`` code points never drop a line.  All columns
    stay, ``text`` holds the remaining lines joined by newlines, and the columns
    ``n_lines`` (before dropping) and ``n_dropped`` are added or replaced.

    Null and empty texts are one empty line and come back empty.  Rows that are
    equal in ``doc_id`` and ``text`` count as one document and are cleaned alike.
    Documents go into the runs in ``batches`` parts; pass ``runs`` to judge new
    documents together with those of earlier calls.
    """
    spark = docs.sparkSession
    runs = runs or LineRuns(spark, fresh_dir(spark, "line-runs"))
    text = F.coalesce(F.col("text"), F.lit(""))
    row_1, row_2 = row_key("doc_id", "text")
    key = F.btrim(ascii_lower(F.col("line")), F.lit(WHITE_SPACE))
    lines = stored(
        docs.select(row_1.alias(ROW[0]), row_2.alias(ROW[1]), F.posexplode(F.split(text, "\n")).alias("position", "line"))
        .select(*ROW, "position", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(*ROW, "position", F.xxhash64("key").alias(HASH[0]), F.xxhash64(F.lit(1), "key").alias(HASH[1]),
                F.pmod(ROW[0], F.lit(batches)).cast("int").alias("batch")),
        "line-hashes", partition_by="batch",
    )
    for batch in range(batches):
        runs.add(lines.where(F.col("batch") == batch), min_docs)

    cuts = (
        lines.join(stored(runs.common(min_docs), "common-lines"), HASH)
        .groupBy(*ROW).agg(F.sort_array(F.collect_set("position")).alias("__cuts"))
    )
    split = docs.withColumns({"__row_1": row_1, "__row_2": row_2, "__lines": F.split(text, "\n")})
    joined = split.join(cuts, (F.col("__row_1") == cuts[ROW[0]]) & (F.col("__row_2") == cuts[ROW[1]]), "left")
    # What stays are the slices between two dropped lines, so the work is linear in the lines.
    edges = F.concat(F.array(F.lit(-1)), F.col("__cuts"), F.array(F.size("__lines")))
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("__cuts")),
        lambda i: F.slice("__lines", F.get("__edges", i) + 2, F.get("__edges", i + 1) - F.get("__edges", i) - 1),
    )
    return (
        joined.withColumn("__edges", edges)
        .withColumns({
            "text": F.when(F.col("__cuts").isNull(), text).otherwise(F.array_join(F.flatten(gaps), "\n")),
            "n_lines": F.size("__lines").cast("long"),
            "n_dropped": F.coalesce(F.size("__cuts"), F.lit(0)).cast("long"),
        })
        .select(*docs.columns, *[c for c in ("n_lines", "n_dropped") if c not in docs.columns])
    )
