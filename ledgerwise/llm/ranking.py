"""Score text quality by pairwise ranking after Bradley and Terry.

Labels say which of two documents is the better one: every labelled good document is
preferred to every bad one.  The model learns a score so that the chance of a document
winning against another is the logistic function of the difference of their scores, which
makes it a logistic regression on differences of features.  Scores only rank; the line
between good and bad is drawn afterwards at the quantile of the labelled scores that
matches the share of bad documents.

The features read no words of any language: how often characters of one kind follow those
of another, and how much the words vary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.llm.common import stored

#: Kinds of characters; all others, and the bytes of letters beyond A-Z, are kinds of their own.
KINDS = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".,;:", "!?", "#*$%&|<>=+_^~\\/@", "'\"()[]{}-")
_KIND_OF = np.full(256, len(KINDS), np.uint8)
_KIND_OF[128:] = len(KINDS) + 1
for _at, _kind in enumerate(KINDS):
    _KIND_OF[list(_kind.encode())] = _at
_KINDS = len(KINDS) + 2
FEATURES = _KINDS**2 + 5
#: Score levels between which pairs are formed.
LEVELS = np.linspace(-32, 32, 257)


def features(text: str | None) -> np.ndarray:
    """Shares of all pairs of neighbouring kinds of characters, and measures of the words."""
    data = (text or "").encode("utf-8", "surrogatepass")
    kinds = _KIND_OF[np.frombuffer(data, np.uint8)].astype(np.int32)
    pairs = np.bincount(kinds[:-1] * _KINDS + kinds[1:], minlength=_KINDS**2) / max(len(data) - 1, 1)
    words = data.split()
    count, distinct = len(words), len(set(words))
    again = sum(map(bytes.__eq__, words[1:], words))
    length = (len(data) - np.count_nonzero((kinds == 3) | (kinds == 4))) / max(count, 1)
    measures = [np.log1p(count), distinct / max(count, 1), np.sqrt(again / max(count, 1)), np.log1p(length), float(count < 10)]
    return np.concatenate([np.sqrt(pairs), measures])


@dataclass(frozen=True)
class RankingModel:
    """A linear score of the features, moved so that ``threshold`` is the chosen quantile."""

    weights: np.ndarray
    offset: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        return (rows * self.weights).sum(axis=1) + self.offset  # each row alone: the same in any batch

    def score(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(rows), -30, 30)))


def _summed(rows: DataFrame, view: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all batches of ``view`` of their features and of which rows are good."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                seen = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                part = view(seen.astype(float), batch.column("quality").to_numpy(zero_copy_only=False) == 1)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"shape": [total.shape], "total": [total.tobytes()]})

    parts = rows.select("quality", "features").mapInArrow(run, "shape array<long>, total binary")
    return parts.rdd.map(lambda part: np.frombuffer(part["total"]).reshape(part["shape"])).treeReduce(np.add)


def _near(margins: np.ndarray) -> np.ndarray:
    """How far each row belongs to each of ``LEVELS``: shared between the two around its margin."""
    places = np.clip(margins, LEVELS[0], LEVELS[-1])[:, None]
    return np.clip(1 - np.abs(places - LEVELS) / (LEVELS[1] - LEVELS[0]), 0, None)


def fit_ranking(rows: DataFrame, threshold: float, penalty: float = 1e-3, steps: int = 25) -> RankingModel:
    """Learn from all pairs of a good and a bad row of ``rows`` (``quality``, ``features``).

    The logistic loss on feature differences, with a squared ``penalty`` on the weights, has one
    minimum, which Newton's method finds.  What a pair adds depends on its two scores only, so
    the rows are summed by score level first and the pairs are formed between levels: the work
    grows with the rows, not with their pairs.  Without rows of both labels all scores are equal
    and stand at 0.5.
    """
    counts = {row["quality"]: row["count"] for row in rows.groupBy("quality").count().collect()}
    if len(counts) < 2:
        return RankingModel(np.zeros(FEATURES), 0.0)
    count, pairs = sum(counts.values()), counts[0] * counts[1]
    mean, square = _summed(rows, lambda seen, _: np.stack([seen.sum(axis=0), (seen**2).sum(axis=0)])) / count
    scale = np.sqrt(np.maximum(square - mean**2, 0))
    unit = np.where(scale > 1e-5, 1 / np.maximum(scale, 1e-5), 0)
    lost = 1 / (1 + np.exp(LEVELS[:, None] - LEVELS))  # the chance that a bad row (across) beats a good one (down)
    unsure = lost * (1 - lost)

    weights = np.zeros(FEATURES)
    for _ in range(steps):

        def by_level(seen: np.ndarray, good: np.ndarray, weights: np.ndarray = weights) -> np.ndarray:
            scaled = (seen - mean) * unit
            near, known = _near(scaled @ weights), np.column_stack([scaled, np.ones(len(scaled))])
            return np.stack([near[good].T @ known[good], near[~good].T @ known[~good]])

        good_rows, bad_rows = _summed(rows, by_level)
        better, winners, worse, losers = good_rows[:, :-1], good_rows[:, -1], bad_rows[:, :-1], bad_rows[:, -1]
        shares = np.stack([unsure.T @ winners, unsure @ losers])  # for bad rows, for good rows

        def products(seen: np.ndarray, good: np.ndarray, weights: np.ndarray = weights, shares: np.ndarray = shares) -> np.ndarray:
            scaled = (seen - mean) * unit
            share = (_near(scaled @ weights) * shares[good.astype(int)]).sum(axis=1)
            return (scaled * share[:, None]).T @ scaled

        across = better.T @ unsure @ worse
        slope = penalty * weights - (better.T @ (lost @ losers) - worse.T @ (lost.T @ winners)) / pairs
        bend = penalty * np.eye(FEATURES) + (_summed(rows, products) - across - across.T) / pairs
        step = np.linalg.solve(bend, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-6:
            break

    # Sums differ in their last digits with the order of their parts; rounded weights do not.
    model = RankingModel(np.round(weights, 5) * unit, 0.0)

    def margins(features: pd.Series) -> pd.Series:
        return pd.Series(np.clip(model.margins(np.stack(features)), -100, 100) if len(features) else [], dtype=float)

    # Rounding bounds how many different values the exact quantile has to hold.
    found = F.round(F.pandas_udf(margins, "double")("features"), 4)
    line = rows.select(found.alias("margin")).agg(F.percentile("margin", F.lit(counts[0] / count))).first()[0]
    return RankingModel(model.weights, float(np.log(threshold / (1 - threshold)) - line))


def rank_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document of ``docs`` (``doc_id``, ``text``) between 0 and 1, higher being better.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; null rows teach nothing).  Rows whose
    crc32 of ``doc_id`` as text is divisible by 5 are held out and never learnt from.  The model
    is fitted on all other labelled documents; a document at ``threshold`` stands at the quantile
    that parts good from bad among them.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).  Null
    and empty texts are scored alike, rows with a null ``doc_id`` count as held out, and repeated
    rows get one result each.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(True))
    taught = labels.where(F.col("quality").isin(0, 1) & ~held_out).select("doc_id", F.col("quality").cast("int").alias("quality")).distinct()

    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([features(text).astype(np.float32) for text in texts])

    seen = stored(docs.select("doc_id", F.pandas_udf(measured, "array<float>")("text").alias("features")), "text-features")
    model = fit_ranking(stored(seen.join(taught, "doc_id").select("quality", "features"), "labelled-features"), threshold)

    def scored(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows)) if len(rows) else [], dtype=float)

    found = seen.select("doc_id", held_out.alias("held_out"), F.pandas_udf(scored, "double")("features").alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
