"""Judge urls by rules and listed hosts, with exact membership from a cascade of Bloom filters.

The first filter holds the listed keys.  Which other keys it takes for listed is
known, because every key that the corpus can ask for is known; the second filter
holds those, the third the listed keys that the second takes for unlisted, and so
on until no key is judged wrongly.  The filters are a few bits per listed key and
travel inside the query, so urls are judged where they are read, without a join.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import ascii_lower, stored

HASHES = 4
BITS_PER_KEY = 8
# (host, start of the path, verdict); a rule holds for the host and all its subdomains.
RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)
# A host with a label that holds one of these is listed.
SPAM_TERMS = ("spam", "casino", "viagra", "porn")


@dataclass(frozen=True)
class BloomFilter:
    words: tuple[int, ...]  # 64 bits each
    seed: int

    @staticmethod
    def _places(key: Column, words: int, seed: int) -> list[Column]:
        return [F.pmod(F.xxhash64(F.lit(seed), F.lit(i), key), F.lit(64 * words)) for i in range(HASHES)]

    @classmethod
    def of(cls, keys: DataFrame, count: int, seed: int) -> BloomFilter:
        """The filter of the column ``key``; only its bits reach the driver, ``BITS_PER_KEY`` a key."""
        words = math.ceil(count * BITS_PER_KEY / 64)
        place = F.explode(F.array(*cls._places(F.col("key"), words, seed)))
        bits = (
            keys.select(place.alias("place")).groupBy(F.floor(F.col("place") / 64).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(place % 64 AS int)))").alias("bits"))
        )
        found = {r["word"]: r["bits"] for r in bits.collect()}
        return cls(tuple(found.get(i, 0) for i in range(words)), seed)

    def holds(self, key: Column) -> Column:
        # One constant array, folded by the optimizer.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<bigint>")
        tests = [
            F.getbit(F.get(words, F.floor(place / 64).cast("int")), (place % 64).cast("int")) == 1
            for place in self._places(key, len(self.words), self.seed)
        ]
        return reduce(Column.__and__, tests)


@dataclass(frozen=True)
class FilterCascade:
    """Exact membership for every key of the universe it was built over."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame) -> FilterCascade:
        """``listed`` and ``universe`` have a column ``key``; nulls are never members.

        Listed keys outside the universe cost space and change nothing.
        """
        listed = stored(listed.where("key IS NOT NULL").select("key").distinct(), "listed-keys")
        levels: list[BloomFilter] = []
        held, count, others = listed, listed.count(), universe
        while count:
            levels.append(BloomFilter.of(held, count, seed=len(levels)))
            wrong = others.where(levels[-1].holds(F.col("key"))).select("key").distinct()
            if len(levels) == 1:
                wrong = wrong.join(listed, "key", "left_anti")
            wrong = stored(wrong, "false-positives")
            held, others, count = wrong, held, wrong.count()
        return cls(tuple(levels))

    def holds(self, key: Column) -> Column:
        listed = F.lit(False)
        for level in reversed(self.levels):
            listed = level.holds(key) & ~listed
        return F.coalesce(listed, F.lit(False))


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host with A-Z in lower case, and path; both empty for urls without ``://`` and nulls."""
    host = ascii_lower(F.regexp_extract(url, "://([^/?#]*)", 1))
    path = F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)
    return F.coalesce(host, F.lit("")), F.coalesce(path, F.lit(""))


def url_keys(path_lengths: list[int]) -> Column:
    """Keys that could be listed for a url, longest first: its host and parents with starts of the path."""
    labels = F.split("host", r"\.")
    hosts = F.transform(F.sequence(F.lit(1), F.size(labels)),
                        lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.lit(n) for n in sorted(path_lengths, reverse=True)]), lambda n: n <= F.char_length("path"))
    return F.flatten(F.transform(hosts, lambda h: F.transform(starts, lambda n: F.concat(h, F.left(F.col("path"), n)))))


def judge_urls(pages: DataFrame, rules: tuple[tuple[str, str, str], ...] = RULES, listed_hosts: DataFrame | None = None) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) to rows with a ``url``.

    The longest fitting rule decides.  Without one, a url is blocked if its host or
    a parent domain is among ``listed_hosts`` (a column ``key``), else allowed.  Null
    urls and urls without ``://`` have an empty host and path and are allowed.
    Columns of these names are replaced, repeated rows stay.
    """
    spark = pages.sparkSession
    host, path = url_parts(F.col("url"))
    split = pages.withColumns({"host": host, "path": path})
    lengths = sorted({0, *(len(path) for _, path, _ in rules)})
    universe = stored(split.select("host", "path").select(F.explode(F.array_distinct(url_keys(lengths))).alias("key")).distinct(), "url-keys")
    by_verdict = {
        verdict: FilterCascade.build(
            spark.createDataFrame([(h + p,) for h, p, v in rules if v == verdict], "key string"), universe)
        for verdict in ("allow", "block")
    }
    empty = spark.createDataFrame([], "key string")
    listed = FilterCascade.build(empty if listed_hosts is None else listed_hosts, universe)
    allowed, blocked = by_verdict["allow"], by_verdict["block"]
    keys = F.col("__keys")
    fitting = F.get(F.filter(keys, lambda k: allowed.holds(k) | blocked.holds(k)), F.lit(0))
    judged = split.withColumn("__keys", url_keys(lengths)).withColumn("rule", fitting)
    verdict = (
        F.when(F.col("rule").isNotNull(), F.when(allowed.holds(F.col("rule")), "allow").otherwise("block"))
        .when(F.exists(keys, listed.holds), "block").otherwise("allow")
    )
    return judged.withColumn("verdict", verdict).drop("__keys")


def hosts_with_terms(pages: DataFrame, terms: tuple[str, ...] = SPAM_TERMS) -> DataFrame:
    """Hosts of the pages that hold one of the terms, as keys to list."""
    host, _ = url_parts(F.col("url"))
    found = reduce(Column.__or__, [F.contains("key", F.lit(term)) for term in terms])
    return pages.select(host.alias("key")).where(found).distinct()
