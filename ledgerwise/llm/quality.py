"""Weak supervision of text quality: rules vote, their accuracies are estimated, a posterior decides.

Each rule reads one or two simple statistics of a document and votes that it is good
prose, that it is junk, or abstains.  Nobody labels documents: expectation
maximisation over how often the rules agree estimates how much each vote is worth,
and every document gets the probability that it is good prose.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import WHITE_SPACE, freeing_memory, stored

SYMBOLS = "#*$%&|<>"
# Frequent function words of English, French, German and Spanish.
FUNCTION_WORDS = frozenset(
    "the of and to in is it for that with was on as are by this be "
    "le la les des du un une et est dans que qui pour par sur au "
    "der die das und den von zu mit ist im nicht ein eine auf sich "
    "el los las en se con una su para del al es por lo".encode().split()
)
_CAPITAL = re.compile(r"[A-ZÀ-ÖØ-Þ]")
_REPEAT_SPAN = 5
_MIX = np.random.default_rng(5).integers(0, 2**63, _REPEAT_SPAN, dtype=np.int64) | 1

STATISTICS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "n_lines": "long", "n_capitals": "long", "n_function_words": "long", "n_sentence_ends": "long",
}


def _statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").split()
    n = len(words)
    lines = [line for line in text.split("\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if n >= _REPEAT_SPAN:
        ids = np.fromiter(map(hash, words), np.int64, n)
        windows = n - _REPEAT_SPAN + 1
        key = sum(ids[i : i + windows] * _MIX[i] for i in range(_REPEAT_SPAN))
        order = np.sort(key)
        twice = order[1:][order[1:] == order[:-1]]
        if len(twice):
            starts = np.flatnonzero(np.isin(key, twice))
            edges = np.zeros(n + 1, np.int32)
            edges[starts] += 1
            edges[starts + _REPEAT_SPAN] -= 1
            repeated = int((np.cumsum(edges) > 0).sum())
    return (
        n, len(text) - sum(map(text.count, WHITE_SPACE)), sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)), repeated, len(lines), len(_CAPITAL.findall(text)),
        sum(map(FUNCTION_WORDS.__contains__, words)),
        sum(text.count(mark) for mark in (". ", ".\n", "? ", "?\n")) + text.endswith((".", "?")),
    )


@freeing_memory
def _text_statistics(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([_statistics(text) for text in texts], columns=list(STATISTICS))


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the columns of ``STATISTICS``; null texts have no words."""
    schema = ", ".join(f"{name} {kind}" for name, kind in STATISTICS.items())
    found = docs.withColumn("__statistics", F.pandas_udf(_text_statistics, schema)("text"))
    return found.withColumns({name: F.col(f"__statistics.{name}") for name in STATISTICS}).drop("__statistics")


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of its words stand in repeated passages."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def rules() -> dict[str, Column]:
    """Votes of every rule: 1 for good prose, -1 for junk, 0 to abstain."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, capitals = F.col("n_symbols") / words, F.col("n_capitals") / chars
    common, ends = F.col("n_function_words") / words, F.col("n_sentence_ends") / words
    long_enough = words >= 30
    return {
        "symbols": _vote(symbols <= 0.02, symbols > 0.2),
        "capitals": _vote(capitals <= 0.1, capitals > 0.3),
        "function_words": _vote(common >= 0.15, long_enough & (common < 0.08)),
        "sentences": _vote((ends >= 0.02) & (ends <= 0.34), long_enough & (ends < 0.005)),
        "word_length": _vote((chars / words).between(3.5, 9), ~(chars / words).between(2.5, 14)),
        "repeated_words": _vote(long_enough & (F.col("n_repeat_words") == 0), F.col("n_repeat_words") > 0.2 * words),
        "repeated_lines": _vote(F.lit(False), F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
    }


@dataclass(frozen=True)
class VoteModel:
    """What every vote adds to the log odds that a document is good prose."""

    prior: float
    weights: dict[str, tuple[float, float, float]]  # for the votes -1, 0 and 1

    def probability(self) -> Column:
        odds = F.lit(self.prior)
        for name, vote in rules().items():
            bad, none, good = self.weights[name]
            odds = odds + F.when(vote == -1, bad).when(vote == 1, good).otherwise(none)
        return 1 / (1 + F.exp(-odds))


def fit_votes(documents: DataFrame, rounds: int = 100) -> VoteModel:
    """Estimate the rules' accuracies from how often each combination of votes occurs.

    Only the counts per combination reach the driver, at most three to the power of
    the number of rules.  Rules are taken as independent given the true quality.
    The estimate starts from the majority vote and assumes, as a weak prior, that
    each rule is right more often than wrong.
    """
    names = list(rules())
    counted = documents.select(*[v.alias(k) for k, v in rules().items()]).groupBy(*names).count().toPandas()
    if counted.empty:
        return VoteModel(0.0, {name: (-1.0, 0.0, 1.0) for name in names})
    votes, count = counted[names].to_numpy(), counted["count"].to_numpy(float)
    good = 1 / (1 + np.exp(-votes.sum(axis=1).astype(float)))
    strength = 0.001 * count.sum() + 1
    for _ in range(rounds):
        share = np.stack([(1 - good) * count, good * count])  # junk, good
        prior = np.log((share[1].sum() + strength) / (share[0].sum() + strength))
        tables = []
        for column in votes.T:
            seen = np.stack([share[:, column == v].sum(axis=1) for v in (-1, 0, 1)], axis=1)
            seen += strength * np.array([[0.5, 0.3, 0.2], [0.2, 0.3, 0.5]])
            tables.append(np.log(seen / seen.sum(axis=1, keepdims=True)))
        weight = np.stack([t[1] - t[0] for t in tables])
        odds = prior + weight[np.arange(len(names)), votes + 1].sum(axis=1)
        good = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
    return VoteModel(float(prior), {n: tuple(map(float, w)) for n, w in zip(names, weight, strict=True)})


def judge(measured: DataFrame, model: VoteModel, least: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``quality`` (probability) and ``kept`` to rows that have statistics."""
    return measured.withColumns({"base_failed": base_failed(), "quality": model.probability()}).withColumn(
        "kept", ~F.col("base_failed") & (F.coalesce("quality", F.lit(0.0)) >= least)
    )


def rate_documents(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document, without its text: one row per input row.

    Null texts and texts of fewer than ten words fail the base check; an empty table
    gives an empty result.
    """
    measured = stored(with_statistics(docs.select("doc_id", "text")).drop("text"), "text-statistics")
    return judge(measured, fit_votes(measured.where(~base_failed())))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules find good, with the columns of ``docs``."""
    base = docs.select("text")
    model = fit_votes(with_statistics(base).where(~base_failed()))
    kept = judge(with_statistics(docs.withColumn("__row", F.struct(*docs.columns)).select("__row", "text")), model)
    return kept.where("kept").select("__row.*")
