"""Wallet balances: combine deltas, apply them, carry snapshots forward.

A snapshot holds one row per wallet and business day:
``closing = opening + delta`` with ``as_of`` the day's 23:59:59.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import day_start, end_of_day, money, money_sum
from ledgerwise.functions.frames import dealt_by
from ledgerwise.operators.activity import WALLET_KEYS
from ledgerwise.operators.polls import members_without_wallets
from ledgerwise.schemas import MONEY, SNAPSHOT_COLUMNS

def zero():
    """Money literal 0."""
    return F.lit(0).cast(MONEY)


def combine_deltas(
    game: DataFrame | None, transfers: DataFrame | None, keys: list[str] = WALLET_KEYS
) -> DataFrame:
    """One row per key present in either input: game, transfer_in, transfer_out, total.

    ``game`` has ``game_delta``; ``transfers`` has ``transfer_in`` and
    ``transfer_out``.  A union followed by one grouped sum, so wallets that
    only have transfers are kept and no full outer join is needed.
    """
    parts = []
    if game is not None:
        parts.append(
            game.select(*keys, F.col("game_delta").alias("game"),
                        zero().alias("transfer_in"), zero().alias("transfer_out"))
        )
    if transfers is not None:
        parts.append(
            transfers.select(*keys, zero().alias("game"), "transfer_in", "transfer_out")
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return (
        rows.groupBy(*keys)
        .agg(
            money_sum("game").alias("game"),
            money_sum("transfer_in").alias("transfer_in"),
            money_sum("transfer_out").alias("transfer_out"),
        )
        .withColumn("total", money(F.col("game") + F.col("transfer_in") + F.col("transfer_out")))
    )


def apply_deltas(
    wallets: DataFrame, deltas: DataFrame, day: dt.date
) -> DataFrame:
    """Snapshot rows: ``closing = opening + total`` (0 when none), stamped ``day 23:59:59``.

    ``wallets`` carry member_id, product_id, wallet_key, polled_at and
    opening.  Deltas of wallets that do not exist are dropped.
    """
    d = deltas.select(*WALLET_KEYS, "total")
    day_lit = F.lit(day)
    return (
        wallets.join(d, WALLET_KEYS, "left")
        .withColumn("delta", money(F.coalesce(F.col("total"), zero())))
        .withColumn("closing", money(F.col("opening") + F.col("delta")))
        .withColumn("business_date", day_lit)
        .withColumn("as_of", end_of_day(day_lit))
        .select(*SNAPSHOT_COLUMNS)
    )


def carry_forward(snapshot: DataFrame) -> DataFrame:
    """Yesterday's closing becomes today's opening (0 when null); working columns go."""
    return snapshot.select(
        *WALLET_KEYS, "wallet_key", "polled_at",
        money(F.coalesce(F.col("closing"), zero())).alias("opening"),
    )


def roll_days(
    wallets: DataFrame,
    deltas: DataFrame,
    last_day: dt.date,
) -> DataFrame:
    """Every daily snapshot from each wallet's first day through ``last_day``.

    ``wallets`` carry member_id, product_id, wallet_key, polled_at,
    ``first_day`` and ``opening`` (the balance at the start of its first
    day).  ``deltas`` carry member_id, product_id, business_date, total.
    Each wallet's day deltas are gathered into one small map (at most one
    entry per day of the range) and joined once; the days are then
    generated and a running sum per wallet gives the closings, equal to
    rolling one day at a time.  Wallets and their deltas are dealt to the same
    tasks before the days are generated, so the many rows of all days are never
    shuffled and no task gathers more wallets than it can roll.
    """
    size = wallets.agg(F.count(F.lit(1)).alias("wallets"), F.min("first_day").alias("first_day")).first()
    days_each = (last_day - size["first_day"]).days + 1 if size["wallets"] else 1
    rows = size["wallets"] * days_each
    per_wallet = dealt_by(deltas.select(*WALLET_KEYS, "business_date", "total"), WALLET_KEYS, rows).groupBy(*WALLET_KEYS).agg(
        F.map_from_entries(F.collect_list(F.struct("business_date", "total"))).alias("_by_day")
    )
    days = F.sequence(F.col("first_day"), F.lit(last_day))
    grid = (
        dealt_by(wallets, WALLET_KEYS, rows).join(per_wallet, WALLET_KEYS, "left")
        .select(
            *WALLET_KEYS, "wallet_key", "polled_at", F.col("opening").alias("_start"), "_by_day",
            F.explode(days).alias("business_date"),
        )
        .withColumn(
            "delta",
            money(F.coalesce(F.try_element_at(F.col("_by_day"), F.col("business_date")), zero())),
        )
    )
    upto = Window.partitionBy(*WALLET_KEYS).orderBy("business_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    closing = money(F.col("_start") + F.sum("delta").over(upto))
    return (
        grid.withColumn("closing", closing)
        .withColumn("opening", money(F.col("closing") - F.col("delta")))
        .withColumn("as_of", end_of_day("business_date"))
        .select(*SNAPSHOT_COLUMNS)
    )


def seeded_on_registration(
    members: DataFrame,
    existing: DataFrame,
    owning_products,
    first_day: dt.date,
    last_day: dt.date,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Zero wallets for members registering on a day in [first_day, last_day] with no wallet.

    Each gets one wallet per wallet-owning product from its registration
    day, polled at that day's midnight, as the daily job would seed them.
    """
    reg_day = F.to_date("registered_at")
    newcomers = members.filter(
        (F.col("registered_at") >= day_start(F.lit(first_day)))
        & (F.col("registered_at") < day_start(F.date_add(F.lit(last_day), 1)))
    ).select("member_id", reg_day.alias("first_day"))
    lacking = newcomers.join(
        members_without_wallets(newcomers.select("member_id"), existing, max_broadcast_rows),
        "member_id",
        "left_semi",
    )
    return lacking.select(
        "member_id",
        F.explode(owning_products).alias("product_id"),
        day_start("first_day").alias("polled_at"),
        "first_day",
        zero().alias("opening"),
    )
