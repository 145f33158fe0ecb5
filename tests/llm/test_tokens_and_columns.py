"""Token ids equal the tokenizer's own, line runs can be continued, and no column name gets in the way."""

import os
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerwise.llm import line_dedup, mixing, near_dup, packing, quality, ranking, repeats
from ledgerwise.llm.common import freeing_memory
from ledgerwise.llm.tokens import WordCachedTokenizer
from tests.llm import brute


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_equal_the_tokenizers(name):
    ours = WordCachedTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))
    rng = random.Random(3)
    # Made-up texts of awkward parts: special marks, letters that grow in lower case, control characters.
    parts = ["<|endoftext|>", "<|startoftext|>", "<|EndOfText|>", "İ", "Kİ", "ß", "é", "é", "word", "Word", "don't", "12", "\x00", "\x1c",
             "\x85", " ", "​", "漢字", "🙂", "\t", "\n", "\r\n", "  ", " ", " ", " ", *".,;:!?*$%&#|"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 12))) for _ in range(6000)] + ["İ!", "İ.", "Kİ!", "<|endoftext|>", "", None]
    for text, ids in zip(texts, ours.encode(pa.array(texts)), strict=True):
        assert ids.tolist() == ours.tokenizer.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_line_runs_go_on_in_later_sessions(spark, tmp_path):
    levels, docs = None, []
    for session in range(6):
        runs = line_dedup.LineRuns(spark, str(tmp_path / "runs"), fan_in=2, levels=levels)
        new = [(10 * session + i, f"common\nonly {session} {i}\nsession {session}") for i in range(3)]
        docs += new
        found = line_dedup.dedup_lines(spark.createDataFrame(new, "doc_id long, text string"), min_docs=4, batches=1, runs=runs)
        expected = brute.common_lines(docs, 4)
        assert {r.doc_id: r.text for r in found.collect()} == {i: expected[i][2] for i, _ in new}
        levels = runs.levels


def test_columns_named_like_inner_ones(spark):
    names = ["steps", "rate", "chars", "row_1", "row_2", "row_hash_1", "line", "key", "position", "batch", "anchor", "bytes", "rep", "set_id",
             "bucket", "component", "features", "score", "task", "place", "length", "ids", "weight", "total", "times", "held_out"]
    docs = spark.range(30).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some words that are the same in all of these "), F.col("id") % 4).alias("text"),
        F.lit("s").alias("source"), *[F.lit("x").alias(n) for n in names])
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"), "score")
    assert line_dedup.dedup_lines(docs).select(*docs.columns).count() == 30
    assert mixing.mix_sources(docs).select(*docs.columns).count() > 0
    assert near_dup.drop_near_duplicates(docs).columns == docs.columns
    assert quality.keep_good(docs).columns == docs.columns
    assert repeats.repeated_passages(docs).count() == 0
    assert packing.pack(packing.tokenized_pieces(docs, path)).count() == 30
    assert ranking.rank_quality(docs, labels).count() == 30


@pytest.mark.skipif(not os.path.exists("/proc/self/statm"), reason="memory is read from /proc")
def test_idle_workers_hold_no_freed_memory():
    def resident():
        with open("/proc/self/statm") as found:
            return int(found.read().split()[1]) * os.sysconf("SC_PAGE_SIZE")

    held = []

    def run(batches):
        blocks = [bytes(2000) for _ in range(100_000)]
        # One block in use behind the freed ones keeps the C library from handing them back.
        held.append(blocks.pop())
        yield from batches

    before = resident()
    assert list(freeing_memory(run)([1, 2])) == [1, 2]
    assert resident() - before < 50_000_000
