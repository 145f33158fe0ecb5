"""Find phrases whose words stand together more often than their parts would suggest.

Texts are parsed without prefixes: a word whose checksum fits a pattern ends a chunk, and
each chunk also takes the next words, as many as a phrase has less one.  Equal passages
fall into equal chunks wherever they stand, so a dictionary of distinct chunks with their
frequencies holds the whole corpus, and phrases are counted inside it, once for each
distinct chunk and times its frequency.  A phrase belongs to the chunk that it starts in.

Few phrases are frequent, so words, pairs and longer phrases are first counted by hash,
each only where both shorter phrases inside it are frequent.  Tasks learn which are from a
bit field of fixed size, which may let rare ones through but never holds a frequent one
back.  What passes is then counted by its text, exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.llm.common import UPPER, freeing_memory, stored

#: Marks and line ends that no phrase goes across.
BREAKS = ".,;:!?\n\x0b\f\r"
_BREAK = b"\xff"  # stands for any of them, as no text holds this byte
_PLAIN = bytes.maketrans((UPPER + BREAKS + "\t").encode(), UPPER.lower().encode() + _BREAK * len(BREAKS) + b" ")
_KEY = ["lang", "phrase"]
_MIX = np.uint64(0x9E3779B97F4A7C15)
_BLOCK = 1 << 15


class _Hashes(dict):
    """Hashes of words, remembered for those seen lately; a break has 0."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        self[word] = found = 0 if word == _BREAK else xxhash.xxh3_64_intdigest(word) or 1
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _parsed(overlap: int, every: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = _Hashes()
        for batch in batches:
            counts: dict[str, Counter] = defaultdict(Counter)
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.binary()), strict=True):
                tokens = text.as_py().translate(_PLAIN).replace(_BREAK, b" \xff ").split()
                if tokens:
                    cuts = np.flatnonzero(hashes.of(tokens[1:]) % np.uint64(every) == 1) + 1
                    edges = [0, *cuts.tolist(), len(tokens)]
                    tokens += [_BREAK] * overlap
                    counts[lang].update(
                        [b" ".join(tokens[start : stop + overlap]) for start, stop in zip(edges, edges[1:], strict=False)])
            for lang, own in counts.items():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(own), pa.string()), pa.array(own.keys(), pa.binary()), pa.array(own.values(), pa.int64())],
                    names=["lang", "chunk", "times"])

    return freeing_memory(run)


def chunk_dictionary(docs: DataFrame, overlap: int, every: int = 32) -> DataFrame:
    """Distinct chunks of all texts and how often each occurs, by language.

    Chunks are words and breaks joined by spaces.  The last ``overlap`` of them also open
    the next chunk, or are breaks where the text is over.
    """
    found = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where(F.col("text").isNotNull())
    chunks = found.mapInArrow(_parsed(overlap, every), "lang string, chunk binary, times long")
    return chunks.groupBy("lang", "chunk").agg(F.sum("times").alias("times"))


@dataclass
class _Places:
    """The words of many chunks in a row, with the places at which their own phrases start."""

    words: pa.DictionaryArray
    hashes: np.ndarray
    own: np.ndarray
    times: np.ndarray
    chunk: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, overlap: int, known: _Hashes) -> _Places:
        split = pc.split_pattern(batch.column("chunk"), " ")
        lengths = pc.list_value_length(split).to_numpy()
        words = split.flatten().dictionary_encode()
        own, ends = np.ones(len(words), bool), np.cumsum(lengths)
        for back in range(1, overlap + 1):
            own[ends - back] = False
        times = np.repeat(batch.column("times").to_numpy(), lengths)
        hashes = known.of(words.dictionary.to_pylist())[words.indices.to_numpy()]
        return cls(words, hashes, own, times, np.repeat(np.arange(len(lengths)), lengths))

    def spelled(self, starts: np.ndarray, size: int) -> pa.Array:
        """The phrases of ``size`` words that start at these places."""
        index = self.words.indices.to_numpy()
        words = [self.words.dictionary.take(pa.array(index[starts + i])) for i in range(size)]
        return pc.binary_join_element_wise(*words, b" ").cast(pa.string())

    def phrases(self, fields: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For phrases of 1, 2, ... words: hashes, and where one starts that may be frequent by the ``fields``."""
        keys, fine = self.hashes, self.hashes != 0
        yield keys, fine & self.own
        for size, field in enumerate(fields, 2):
            fine = fine & _set_in(field, keys)
            fine = fine & np.roll(fine, -1)
            keys = keys * _MIX + np.roll(self.hashes, 1 - size)
            yield keys, fine & self.own


def _set_in(field: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(len(field) * 8 - 1)
    return (field[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _merged(keys: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every distinct key, one place that holds it and the sum of its times."""
    order = np.argsort(keys)
    keys = keys[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return order[first], np.add.reduceat(times[order], first)


def _hashed(overlap: int, fields: list[np.ndarray]) -> Callable:
    """Occurrences of phrases, one word longer than the last of ``fields`` knows, by hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            places = _Places.of(batch, overlap, known)
            *_, (keys, starts) = places.phrases(fields)
            keys, times = keys[starts], places.times[starts]
            if len(keys):
                one, sums = _merged(keys, times)
                yield pa.RecordBatch.from_arrays([pa.array(keys[one].view(np.int64)), pa.array(sums)], names=["key", "times"])

    return freeing_memory(run)


def _bit_field(keys: DataFrame, bits: int) -> np.ndarray:
    """A field of ``bits`` bits (a power of two) in which the last bits of every key are set."""

    def packed(found: pd.Series) -> pd.Series:
        blocks = []
        for places in found:
            block = np.zeros(_BLOCK, bool)
            block[places] = True
            blocks.append(np.packbits(block, bitorder="little").tobytes())
        return pd.Series(blocks)

    at = F.col("key").bitwiseAND(F.lit(bits - 1))
    blocks = keys.select(F.shiftright(at, 15).alias("block"), at.bitwiseAND(F.lit(_BLOCK - 1)).cast("int").alias("place"))
    blocks = blocks.groupBy("block").agg(F.collect_set("place").alias("places"))
    field = np.zeros(max(bits, _BLOCK) // 8, np.uint8).reshape(-1, _BLOCK // 8)
    for block, content in blocks.select("block", F.pandas_udf(packed, "binary")("places")).collect():
        field[block] = np.frombuffer(content, np.uint8)
    return field.ravel()[: bits // 8]


def _added_up(batches: Iterator[pa.RecordBatch], most: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """The same counts with those of equal phrases added up, among ``most`` rows at a time."""
    held: list[pa.RecordBatch] = []

    def summed() -> list[pa.RecordBatch]:
        found = pa.Table.from_batches(held).group_by(["lang", "phrase"], use_threads=False).aggregate([("a", "sum")])
        return found.select(["lang", "phrase", "a_sum"]).rename_columns(["lang", "phrase", "a"]).to_batches()

    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) > most:
            held = summed()
            if sum(b.num_rows for b in held) > most // 2:
                yield from held
                held = []
    if held:
        yield from summed()


def _spelled(overlap: int, fields: list[np.ndarray]) -> Callable:
    """Occurrences of all phrases that the ``fields`` let through, and under the empty phrase those of all words.

    The longest phrases have no field of their own; both shorter ones inside them must pass.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Hashes()
        for batch in batches:
            places = _Places.of(batch, overlap, known)
            langs = batch.column("lang").dictionary_encode()
            code = langs.indices.to_numpy()[places.chunk]

            def counted(lang: np.ndarray, phrases: pa.Array, times: np.ndarray, names: pa.Array = langs.dictionary) -> pa.RecordBatch:
                return pa.RecordBatch.from_arrays(
                    [names.take(pa.array(lang)), phrases, pa.array(times, pa.int64())], names=["lang", "phrase", "a"])

            for size, (keys, starts) in enumerate(places.phrases(fields), 1):
                if size == 1:
                    totals = np.bincount(code[starts], places.times[starts], len(langs.dictionary)).astype(np.int64)
                    yield counted(np.arange(len(totals)), pa.array([""] * len(totals)), totals)
                at = np.flatnonzero(starts & _set_in(fields[size - 1], keys) if size <= len(fields) else starts)
                if len(at):
                    one, sums = _merged(keys[at] * _MIX + code[at].astype(np.uint64), places.times[at])
                    yield counted(code[at[one]], places.spelled(at[one], size), sums)

    return freeing_memory(lambda batches: _added_up(counts(batches)))


def frequent_phrases(docs: DataFrame, most_words: int = 3, least: int = 10, field_bits: int = 1 << 26) -> DataFrame:
    """``lang``, ``phrase``, ``words`` and ``a``, the occurrences of every phrase that has ``least`` of them.

    The empty phrase (0 words) holds the number of all words of a language.
    """
    overlap = most_words - 1
    chunks = stored(chunk_dictionary(docs, overlap), "chunk-dictionary")
    fields: list[np.ndarray] = []
    for _ in range(most_words - 1):
        hashed = chunks.select("chunk", "times").mapInArrow(_hashed(overlap, fields), "key long, times long")
        often = hashed.groupBy("key").agg(F.sum("times").alias("times")).where(F.col("times") >= least)
        fields.append(_bit_field(often, field_bits))
    counted = chunks.mapInArrow(_spelled(overlap, fields), "lang string, phrase string, a long").groupBy(*_KEY).agg(F.sum("a").alias("a"))
    words = F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " ")))
    return stored(counted.where((F.col("a") >= least) | (F.col("phrase") == "")).withColumn("words", words), "frequent-phrases")


def _worst_cuts(phrases: DataFrame, candidates: DataFrame) -> DataFrame:
    """The cut into two parts at which a candidate scores lowest, with the parts' counts."""
    split = F.split("phrase", " ")
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1))).select(
        "*", F.array_join(F.slice(split, F.lit(1), F.col("k")), " ").alias("first"),
        F.array_join(F.slice(split, F.col("k") + 1, F.col("words") - F.col("k")), " ").alias("rest"))
    parts = phrases.where("words > 0")
    for part, count in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(parts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    # Counts of up to 15 digits: their products are exact as decimals, and no score passes a million.
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    cuts = cuts.withColumns({"over": exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"), "under": exact["l"] * exact["r"]})
    worst = F.min(F.struct(F.expr("over div under").alias("score"), "k", "l", "r")).alias("worst")
    return cuts.groupBy(*_KEY, "words", "a").agg(worst).select(*_KEY, "words", "a", "worst.l", "worst.r", "worst.score")


def _inside_longer(candidates: DataFrame, most_words: int) -> DataFrame:
    """For every phrase inside longer candidates, the count of the most frequent of these."""
    split = F.split("phrase", " ")

    def parts(size: int) -> DataFrame:
        found = F.transform(F.sequence(F.lit(1), F.col("words") - size + 1), lambda at: F.array_join(F.slice(split, at, F.lit(size)), " "))
        return candidates.where(F.col("words") > size).select("lang", F.explode(found).alias("phrase"), "a")

    inside = reduce(DataFrame.unionAll, map(parts, range(2, most_words)))
    return inside.groupBy(*_KEY).agg(F.max("a").alias("longer"))


def collocations(docs: DataFrame, most_words: int = 3, least: int = 10, percent: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``most_words`` words of every language by how firmly they hold together.

    Texts are lower-cased (A-Z only) and broken at ``BREAKS``; words stand between spaces and
    tabs.  A phrase needs ``least`` occurrences ``a``.  Cut in two parts that occur ``l`` and
    ``r`` times it scores ``a * a / (l * r)`` in millionths, and its lowest-scoring cut counts,
    the first at a tie.  Phrases that stand inside a longer one in ``percent`` of their
    occurrences or more are dropped.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score``; ties go to the more frequent phrase, then by the bytes of the phrase.
    A null language counts as ``und``; null texts have no words, other columns are not used,
    and rows that are repeated count as often as they stand there.
    """
    phrases = frequent_phrases(docs, most_words, least)
    candidates = phrases.where("words > 1")
    scored = _worst_cuts(phrases, candidates)
    if most_words > 2:
        scored = scored.join(_inside_longer(candidates, most_words), _KEY, "left").where(
            F.col("longer").isNull() | (100 * F.col("longer") < percent * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of every share of a language first, so that no task ranks a whole language.
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = scored.withColumn("share", share).withColumn(
        "rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = phrases.where("words = 0").select("lang", F.col("a").alias("n"))
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
