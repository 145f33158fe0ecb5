"""The corpus operators applied to whole tables, one function for each, with digests of their results."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.llm import (
    close_vectors, collocations, line_dedup, mixing, near_dup, packing, quality, ranking, repeats, token_files, url_filter,
    whitening,
)
from ledgerwise.llm.common import read_table, row_key
from ledgerwise.sources.workspace import fresh_dir


def common_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once lines found in ten or more documents are gone."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    cleaned = line_dedup.dedup_lines(docs, min_docs=10, min_chars=1)
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is good enough to train on."""
    return quality.rate_documents(read_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_dup.near_duplicates(read_table(spark, folder, "documents"), shingle_words=4, percent=80)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """The documents repeated or thinned so that small sources weigh more, in random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"), smoothing=0.5)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in gapless training sequences of 1,024 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = packing.tokenized_pieces(read_table(spark, folder, "documents"), path, max_tokens=1024, end_id=2)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids"))
    packed = packing.pack(checked.drop("ids"), max_tokens=1024)
    return packed.select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32",
                         "sequence_id", "offset")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the url rules and the list of spam hosts let in."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    judged = url_filter.judge_urls(pages, listed_hosts=url_filter.hosts_with_terms(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")


def close_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of 0.98 or more."""
    return close_vectors.close_vectors(read_table(spark, folder, "embeddings"), least=0.98)


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document stands in the written token files, and a checksum of its ids."""
    path = fresh_dir(spark, "token-files")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_tokens(read_table(spark, folder, "documents"), path, tokenizer, end_id=1)
    found = token_files.read_tokens(spark.read.schema(token_files.FRAMES).parquet(path))
    return found.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without passages of 400 bytes that stand elsewhere too."""
    docs = read_table(spark, folder, "documents")
    found = repeats.repeated_passages(docs, length=400)
    cut = found.select(
        "row_1", "row_2", F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("removed"),
        F.size("spans").alias("spans"), F.sha2("kept", 256).alias("left")).dropDuplicates(["row_1", "row_2"])
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    row_1, row_2 = row_key("doc_id", "text")
    whole = docs.select("doc_id", row_1.alias("row_1"), row_2.alias("row_2"), F.octet_length(text).alias("n_bytes"),
                        F.sha2(text, 256).alias("whole"))
    return whole.join(cut, ["row_1", "row_2"], "left").select(
        "doc_id", F.col("n_bytes").cast("long").alias("n_bytes"), F.coalesce("removed", F.lit(0)).alias("n_removed"),
        F.coalesce("spans", F.lit(0)).cast("long").alias("n_spans"), F.coalesce("left", "whole").alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the 16 strongest components, scaled to equal variance: a row for each."""
    found = whitening.whiten(read_table(spark, folder, "embeddings"), most=16)
    entries = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "entry")
    return found.select("vec_id", "n", "deviation", "identity_error", entries).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", F.col("deviation").try_cast("long").alias("deviation"),
        "entry.whitened", "entry.explained", "identity_error")


def ranked_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learnt from which labelled documents are better."""
    return ranking.rank_quality(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), threshold=0.3)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of two or three words that hold together best, for every language."""
    return collocations.collocations(read_table(spark, folder, "documents"), most_words=3, least=10, percent=50, top=2000)
