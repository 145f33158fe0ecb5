"""Mix sources to target weights by giving every document a Poisson number of copies.

A source that should weigh more than its share of the text is repeated, one that
should weigh less is thinned.  The number of copies is the inverse of the source's
Poisson distribution at a value hashed from the document, so a rerun, a retry or
another partitioning gives the same mixture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _poisson_steps(mean: Column) -> Column:
    """The Poisson distribution function at 0, 1, 2, ... until what is left is negligible."""
    last = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct(
        (-mean).alias("log_p"), F.exp(-mean).alias("total"), F.array(F.exp(-mean)).alias("steps")
    )

    def step(done: Column, k: Column) -> Column:
        log_p = done["log_p"] + F.log(mean) - F.log(k.cast("double"))
        total = done["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"),
                        F.concat(done["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda done: done["steps"])


def source_rates(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5,
                 size: float = 1.0) -> DataFrame:
    """Mean copies per document of every source: (source, chars, rate, steps).

    ``weights`` are (source, weight) rows; sources without a row or with a null
    weight get none of the mixture.  Without ``weights`` a source weighs its
    characters to the power ``smoothing``, which lifts small sources.  The mixture
    has ``size`` times the characters of ``docs``.  The null source is a source
    like any other; a source without text keeps its documents once.
    """
    sizes = docs.groupBy("source").agg(F.sum(F.coalesce(F.char_length("text"), F.lit(0))).cast("double").alias("chars"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("chars", F.lit(smoothing)))
    else:
        given = weights.groupBy(F.col("source").alias("__source")).agg(F.sum("weight").cast("double").alias("weight"))
        weighed = sizes.join(given, F.col("source").eqNullSafe(F.col("__source")), "left").drop("__source")
        weighed = weighed.withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    total = weighed.agg(F.struct(F.sum("chars").alias("chars"), F.sum("weight").alias("weight")).alias("all")).scalar()
    wanted = F.lit(size) * total["chars"] * F.col("weight") / F.when(total["weight"] > 0, total["weight"])
    rate = F.when(F.col("chars") > 0, F.coalesce(wanted / F.col("chars"), F.lit(0.0))).otherwise(F.lit(1.0))
    return weighed.select("source", "chars", rate.alias("rate")).withColumn(
        "steps", F.when(F.col("rate") > 0, _poisson_steps(F.col("rate"))).otherwise(F.array(F.lit(1.0))))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, smoothing: float = 0.5, size: float = 1.0,
                seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources have their target weights, in random order.

    All columns stay; ``copy`` numbers the copies of a document from 0 and replaces
    a column of that name.  Rows that are equal in ``doc_id`` and ``text`` get the
    same number of copies each.  See ``source_rates`` for the weights, null sources
    and empty texts; an empty table gives an empty mixture.
    """
    rates = source_rates(docs, weights, smoothing, size).select(F.col("source").alias("__source"), F.col("steps").alias("__steps"))
    # 52 hashed bits are an exact double from 0 up to, not including, 1.
    chance = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) / F.lit(float(2**52))
    counted = docs.drop("copy").join(rates, F.col("source").eqNullSafe(F.col("__source"))).withColumn(
        "__copies", F.size(F.filter("__steps", lambda step: step <= chance)))
    copies = counted.where(F.col("__copies") > 0).withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.col("__copies") - 1)))
    order = F.xxhash64(F.lit(seed + 1), "doc_id", "text", "copy")
    shuffled = copies.withColumn("__order", order).repartition("__order").sortWithinPartitions("__order")
    return shuffled.drop("__order", "__copies", "__source", "__steps")
