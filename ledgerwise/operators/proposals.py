"""Corrections proposed from what later activity shows a polled balance must have been."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import money
from ledgerwise.operators.activity import WALLET_KEYS


def correction_proposals(openings: DataFrame, statement: DataFrame) -> DataFrame:
    """The least amount that each wallet must have held more, so that it never falls below zero.

    ``openings`` carry member_id, product_id, polled_at and opening; ``statement`` is the
    wallets' statement from their polls on.  A wallet's balances are its opening and the
    opening plus the running total after each event.  ``lowest_at`` is the first time at
    which the lowest one is reached.  Wallets that never fall below zero give no row.
    """
    order = ["event_at", "source", "source_id"]
    # Events of one wallet are combined before they meet its opening, so no hot wallet is joined row by row.
    lowest = F.min(F.struct("running_total", *order)).alias("_low")
    lows = statement.groupBy(*WALLET_KEYS).agg(lowest).select(
        *WALLET_KEYS, F.col("_low.running_total").alias("_change"), F.col("_low.event_at").alias("_at")
    )
    fell = F.coalesce(F.col("_change") < 0, F.lit(False))
    return (
        openings.join(lows, WALLET_KEYS, "left")
        .select(
            *WALLET_KEYS, F.lit("add").alias("mode"),
            money(-(F.col("opening") + F.when(fell, F.col("_change")).otherwise(0))).alias("amount"),
            F.when(fell, F.col("_at")).otherwise(F.col("polled_at")).alias("lowest_at"),
        )
        .filter(F.col("amount") > 0)
    )
