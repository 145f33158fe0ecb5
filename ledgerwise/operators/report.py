"""The daily discrepancy report.

Per member and business day: deposits, withdrawals and bonuses on the
central ledger, the positive local wallet total, the house's winnings and the
central wallet's opening balance.  Members whose net deposits fall furthest
below what the house won from them come first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.exprs import day_start, micros_between, money, money_sum
from ledgerwise.functions.frames import drop_copies
from ledgerwise.operators.activity import posted_in
from ledgerwise.schemas import MONEY

PARTS = ["deposit", "withdrawal", "bonus", "local_total", "house_win", "central_opening"]


def flow_kinds(rules: WalletRules = DEFAULT_RULES) -> tuple[F.Column, F.Column, F.Column]:
    """Whether a ledger entry is a deposit, a withdrawal or a bonus; at most one of them holds.

    Entry types are compared lower-cased (not trimmed).
    """
    kind, amount = F.lower("entry_type"), F.col("amount")
    return (
        kind.isin(*rules.deposit_types) & (amount > 0),
        kind.isin(*rules.withdrawal_types) & (amount < 0),
        kind.isin(*rules.bonus_types),
    )


def cash_flows(ledger: DataFrame, day: dt.date, rules: WalletRules = DEFAULT_RULES) -> DataFrame:
    """Per member: deposit, withdrawal and bonus of one day, in a single pass.

    Members with no counted entry get no row.
    """
    start = dt.datetime.combine(day, dt.time())
    amount = F.col("amount")
    is_dep, is_wd, is_bonus = flow_kinds(rules)
    rows = (
        posted_in(ledger, start, start + dt.timedelta(days=1))
        .select("entry_id", "member_id", "entry_type", "amount")
        .filter(is_dep | is_wd | is_bonus)
    )
    return (
        drop_copies(rows, "entry_id")
        .groupBy("member_id")
        .agg(
            money_sum(F.when(is_dep, amount)).alias("deposit"),
            money_sum(F.when(is_wd, amount)).alias("withdrawal"),
            money_sum(F.when(is_bonus, amount)).alias("bonus"),
        )
    )


def positive_wallet_total(snapshot: DataFrame) -> DataFrame:
    """Per member, the sum of opening balances above zero."""
    return (
        snapshot.filter(F.col("opening") > 0)
        .groupBy("member_id")
        .agg(money_sum("opening").alias("local_total"))
    )


def daily_win_loss(summary: DataFrame, day: dt.date) -> DataFrame:
    """Per member, house revenue of one day over all game types."""
    return (
        summary.filter(F.col("business_date") == F.lit(day))
        .groupBy("member_id")
        .agg(money_sum("house_revenue").alias("house_win"))
    )


def central_balance_at(instant) -> F.Column:
    """Balance of the central wallet at ``instant`` seen from one entry.

    An entry posted before the instant gives its balance after; one at or
    after the instant gives its balance before.
    """
    return F.when(F.col("posted_at") < instant, F.col("balance_after")).otherwise(
        F.col("balance_before")
    )


def distance_us(instant) -> F.Column:
    return F.abs(micros_between("posted_at", instant))


def opening_central_balance(ledger: DataFrame, day: dt.date) -> DataFrame:
    """Per member, the central balance at the day's first midnight from the nearest entry.

    All history is searched, on both sides of the midnight; ties in distance
    take the lowest balance.  One ``min(struct)`` aggregation, combined
    map-side, so a very active member costs no more than any other.
    Repeated copies of an entry cannot change a minimum, so they need no
    removal.
    """
    instant = day_start(F.lit(day))
    best = F.min(F.struct(distance_us(instant).alias("d"), central_balance_at(instant).alias("v")))
    return ledger.groupBy("member_id").agg(best.v.alias("central_opening"))


def line_up(parts: list[DataFrame], columns: list[str], keys: Sequence[str] = ("member_id",)) -> DataFrame:
    """Full outer alignment of per-member parts on member_id, or on other ``keys``.

    Each part has one row per member (or key); the union of all parts is grouped once
    (one shuffle) instead of chaining full outer joins.  A value is null when
    its part has no row for the member.
    """
    padded = []
    for p in parts:
        have = set(p.columns)
        padded.append(
            p.select(
                *keys,
                *[(F.col(c) if c in have else F.lit(None)).cast(MONEY).alias(c) for c in columns],
            )
        )
    rows = padded[0]
    for p in padded[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy(*keys).agg(*[F.max(c).alias(c) for c in columns])


def discrepancy_rows(
    ledger: DataFrame,
    summary: DataFrame,
    snapshot: DataFrame,
    day: dt.date,
    rules: WalletRules = DEFAULT_RULES,
    day_ledger: DataFrame | None = None,
) -> DataFrame:
    """All members with any part, missing parts 0, with net_deposit and discrepancy.

    ``day_ledger`` may supply the day's entries where they can be read on their own.
    """
    lined = line_up(
        [
            cash_flows(ledger if day_ledger is None else day_ledger, day, rules),
            positive_wallet_total(snapshot),
            daily_win_loss(summary, day),
            opening_central_balance(ledger, day),
        ],
        PARTS,
    )
    filled = lined.select("member_id", *[money(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in PARTS])
    return filled.withColumn("net_deposit", money(F.col("deposit") + F.col("withdrawal"))).withColumn(
        "discrepancy", money(F.col("net_deposit") - F.col("house_win"))
    )


def revenue_discrepancy_top(
    ledger: DataFrame,
    summary: DataFrame,
    snapshot: DataFrame,
    members: DataFrame,
    day: dt.date,
    k: int = 100,
    rules: WalletRules = DEFAULT_RULES,
    day_ledger: DataFrame | None = None,
) -> DataFrame:
    """The ``k`` members with the lowest discrepancy (ties by member_id), named and dated.

    The top-k runs first and is checkpointed (``k`` rows), so the members
    table is only probed for those ``k`` ids through a broadcast semi join,
    and the names come back through a broadcast of at most ``k`` rows.
    """
    top = (
        discrepancy_rows(ledger, summary, snapshot, day, rules, day_ledger)
        .orderBy(F.col("discrepancy").asc(), F.col("member_id").asc())
        .limit(k)
        .checkpoint(eager=True)
    )
    names = members.select("member_id", "member_name").join(
        F.broadcast(top.select("member_id")), "member_id", "left_semi"
    )
    named = top.join(F.broadcast(names), "member_id", "left")
    return named.select(
        "member_id", "member_name", "deposit", "withdrawal", "bonus", "local_total", "house_win",
        "central_opening", "net_deposit", "discrepancy", F.lit(day).alias("business_date"),
    )


def member_exposure(snapshot: DataFrame, ledger: DataFrame, day: dt.date) -> DataFrame:
    """Per member at the end of ``day``: local closings, central balance and their total.

    ``local_closing`` sums the closings of the day's snapshot; the central
    balance is taken from the ledger entry nearest the next midnight, as for
    the report's opening balance.  Members present in either part get a row;
    a missing part is 0.
    """
    local = snapshot.groupBy("member_id").agg(money_sum("closing").alias("local_closing"))
    central = opening_central_balance(ledger, day + dt.timedelta(days=1)).withColumnRenamed(
        "central_opening", "central_closing"
    )
    lined = line_up([local, central], ["local_closing", "central_closing"])
    filled = lined.select(
        "member_id", *[money(F.coalesce(F.col(c), F.lit(0))).alias(c) for c in ("local_closing", "central_closing")]
    )
    return filled.withColumn("exposure", money(F.col("local_closing") + F.col("central_closing")))


def daily_wallet_kpis(snapshots: DataFrame) -> DataFrame:
    """Per business day over daily snapshots: wallet counts and money totals.

    One pass with conditional aggregates: wallets, wallets that changed,
    wallets below zero, wallets that went below zero that day, and the total
    opening, delta and closing.
    """
    changed = F.col("delta") != 0
    negative = F.col("closing") < 0
    newly = (F.col("opening") >= 0) & negative
    return snapshots.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("wallets"),
        F.count(F.when(changed, 1)).alias("changed_wallets"),
        F.count(F.when(negative, 1)).alias("negative_wallets"),
        F.count(F.when(newly, 1)).alias("newly_negative_wallets"),
        money_sum("opening").alias("total_opening"),
        money_sum("delta").alias("total_delta"),
        money_sum("closing").alias("total_closing"),
    )
