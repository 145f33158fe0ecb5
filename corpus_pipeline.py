"""From raw documents to packed training sequences.

Each stage takes all documents that the one before it kept.  Documents the quality
rules reject go first, so that later stages count and compare good text only; then
lines shared by many documents, near copies, the balance of sources, and packing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import line_dedup, mixing, near_dup, packing, quality
from ledgerwise.llm.common import read_table, stored


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules find good."""
    return quality.keep_good(docs)


def without_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without the lines that ten or more of them share."""
    cleaned = line_dedup.dedup_lines(docs, min_docs=10)
    return cleaned.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return near_dup.drop_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or thinned so that small sources weigh more."""
    return mixing.mix_sources(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of the documents and their places in sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packing.pack(packing.tokenized_pieces(docs, path, max_tokens=1024), max_tokens=1024)


STAGES = [
    ("good documents", good_documents),
    ("without common lines", without_common_lines),
    ("without near copies", without_near_copies),
    ("mixed sources", mixed_sources),
    ("packed sequences", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``, each written before the next reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
