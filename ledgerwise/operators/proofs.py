"""Proofs that balances add up, and the reasons where they do not."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import money, money_sum, transfer_into_key, transfer_out_key
from ledgerwise.functions.frames import drop_copies
from ledgerwise.operators.activity import WALLET_KEYS
from ledgerwise.operators.balances import zero
from ledgerwise.operators.catalog import Catalog
from ledgerwise.operators.report import line_up

CENTRAL = ["central_opening", "external", "to_local", "central_closing"]
LOCAL = ["local_opening", "game_result", "local_closing"]


def central_movements(ledger: DataFrame) -> DataFrame:
    """Per member over all given entries: first and last balance, money sent to local wallets, all other money.

    First and last are found by time, then entry id.  All parts are combined before
    the shuffle, so a very active member costs no more than any other.
    """
    is_transfer = transfer_into_key("entry_type").isNotNull() | transfer_out_key("entry_type").isNotNull()
    entries = drop_copies(
        ledger.select(
            "entry_id", "member_id", "posted_at", "amount", "balance_before", "balance_after",
            F.coalesce(is_transfer, F.lit(False)).alias("is_transfer"),
        ),
        "entry_id",
    )
    return entries.groupBy("member_id").agg(
        F.min(F.struct("posted_at", "entry_id", "balance_before"))["balance_before"].alias("central_opening"),
        money_sum(F.when(~F.col("is_transfer"), F.col("amount"))).alias("external"),
        money_sum(F.when(F.col("is_transfer"), -F.col("amount"))).alias("to_local"),
        F.max(F.struct("posted_at", "entry_id", "balance_after"))["balance_after"].alias("central_closing"),
    )


def member_money_proof(
    ledger: DataFrame, snapshots: DataFrame, summary: DataFrame, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Whether each member's money is conserved from ``first_day`` through ``last_day``, on both sides.

    ``ledger`` and ``summary`` hold the period's rows only; of ``snapshots`` the first
    and last day are read.  The central wallet must change by external money less what
    went to local wallets (``central_gap``), and the local wallets by what came in plus
    what the member won (``local_gap``).  Without entries the central balances are null
    and their gap is 0; other missing sums are 0.
    """
    day = F.col("business_date")
    local = snapshots.filter(day.isin(first_day, last_day)).groupBy("member_id").agg(
        money_sum(F.when(day == F.lit(first_day), F.col("opening"))).alias("local_opening"),
        money_sum(F.when(day == F.lit(last_day), F.col("closing"))).alias("local_closing"),
    )
    games = summary.groupBy("member_id").agg(money_sum(-F.col("house_revenue")).alias("game_result"))
    lined = line_up([central_movements(ledger), local, games], [*CENTRAL, *LOCAL])
    filled = lined.withColumns({c: F.coalesce(c, zero()) for c in ("external", "to_local", *LOCAL)})
    central_gap = F.col("central_closing") - F.col("central_opening") - F.col("external") + F.col("to_local")
    local_gap = F.col("local_closing") - F.col("local_opening") - F.col("to_local") - F.col("game_result")
    return filled.select(
        "member_id", *CENTRAL, money(F.coalesce(central_gap, F.lit(0))).alias("central_gap"),
        *LOCAL, money(local_gap).alias("local_gap"),
    )


def negative_runs(snapshots: DataFrame, last_day: dt.date) -> DataFrame:
    """Wallets below zero on ``last_day``, and the first day of the unbroken negative run that ends there.

    ``snapshots`` hold every day of a wallet up to ``last_day``.  The run begins after
    the last day at or above zero, or with the wallet's first day, so one pass that
    combines before the shuffle finds it, without ordering any wallet's days.
    """
    day, ends_here = F.col("business_date"), F.col("business_date") == F.lit(last_day)
    return (
        snapshots.filter(day <= F.lit(last_day))
        .groupBy(*WALLET_KEYS)
        .agg(
            F.max(F.when(ends_here, F.col("closing"))).alias("closing"),
            F.max(F.when(ends_here, F.col("polled_at"))).alias("polled_at"),
            F.max(F.when(F.col("closing") >= 0, day)).alias("last_covered"),
            F.min("business_date").alias("first_seen"),
        )
        .filter(F.col("closing") < 0)
        .select(
            *WALLET_KEYS, "polled_at", "closing",
            F.coalesce(F.date_add("last_covered", 1), F.col("first_seen")).alias("negative_since"),
        )
    )


def negative_wallet_causes(
    negative: DataFrame, wallet_bets: DataFrame, gaps: DataFrame, payouts: DataFrame, catalog: Catalog
) -> DataFrame:
    """The known causes behind each wallet of :func:`negative_runs`.

    ``unreturned_stake`` sums the stakes of ``wallet_bets`` (joined to these wallets)
    that were placed by the wallet's poll, which daily rolling never returns.
    ``ledger_gaps`` counts the member's broken ledger chains since that poll, and
    ``repeated_payouts`` the repeated payouts on the wallet's product.  ``gaps`` and
    ``payouts`` are results of the audits of the same names.
    """
    wallets = negative.select(*WALLET_KEYS, F.col("polled_at").alias("since"))
    stakes = wallet_bets.filter(F.col("bet_at") <= F.col("polled_at")).groupBy(*WALLET_KEYS).agg(
        money_sum("stake").alias("unreturned_stake")
    )
    broken = gaps.select("member_id", "posted_at").join(wallets, "member_id").filter(F.col("posted_at") >= F.col("since"))
    repeated = (
        catalog.resolve_games(payouts.select("member_id", "game_type", "paid_at"))
        .join(wallets, WALLET_KEYS)
        .filter(F.col("paid_at") >= F.col("since"))
    )
    found = negative.join(stakes, WALLET_KEYS, "left")
    for rows, name in ((broken, "ledger_gaps"), (repeated, "repeated_payouts")):
        found = found.join(rows.groupBy(*WALLET_KEYS).agg(F.count(F.lit(1)).alias(name)), WALLET_KEYS, "left")
    none = F.lit(0).cast("long")
    return found.select(
        *WALLET_KEYS, "closing", "negative_since", F.coalesce("unreturned_stake", zero()).alias("unreturned_stake"),
        F.coalesce("ledger_gaps", none).alias("ledger_gaps"), F.coalesce("repeated_payouts", none).alias("repeated_payouts"),
    )


def reanchored(rolled: DataFrame, repolled: DataFrame) -> DataFrame:
    """One day's snapshot restated from new polls, with what each wallet had drifted by.

    Both sides are snapshots of the same day.  A wallet with a new poll takes that
    side's whole row, any other keeps the rolled one.  Adds ``rolled`` and ``repolled``
    (the closings of both sides) and ``correction``, their difference, null where a
    side lacks the wallet.
    """
    kept = [c for c in rolled.columns if c not in WALLET_KEYS]
    sides = [
        side.select(*WALLET_KEYS, F.struct(*kept).alias(name), F.struct(*kept).alias("row"), F.lit(rank).alias("rank"))
        for rank, (side, name) in enumerate(((rolled, "rolled"), (repolled.select(*rolled.columns), "repolled")))
    ]
    both = sides[0].unionByName(sides[1], allowMissingColumns=True).groupBy(*WALLET_KEYS).agg(
        F.max_by("row", "rank").alias("row"),
        F.max("rolled.closing").alias("rolled"),
        F.max("repolled.closing").alias("repolled"),
    )
    columns = [c if c in WALLET_KEYS else f"row.{c}" for c in rolled.columns]
    return both.select(*columns, "rolled", "repolled", money(F.col("repolled") - F.col("rolled")).alias("correction"))
