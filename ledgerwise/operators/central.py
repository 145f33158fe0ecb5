"""Daily balances and flows of the central wallet.

A balance at midnight is known from the entry nearest to it.  Instead of searching all
entries for every midnight, each member's days are first reduced to their two ends; the ends
of neighbouring days then settle the midnights between them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.exprs import day_start, micros_between, money, money_sum, transfer_into_key, transfer_out_key
from ledgerwise.functions.frames import dealt_by, drop_copies
from ledgerwise.operators.balances import zero
from ledgerwise.operators.report import PARTS, flow_kinds, line_up

KEYS = ["business_date", "member_id"]


def day_ends(ledger: DataFrame) -> DataFrame:
    """Per member and day with entries: the balances at its first and last instant.

    ``opened`` holds the first ``posted_at`` and the ``value`` before it, ``closed`` the last
    one and the value after it; where entries share the instant, the lowest value counts.
    Both combine before the shuffle, and repeated entries change neither.
    """
    first = F.min(F.struct("posted_at", F.col("balance_before").alias("value")))
    last = F.max(F.struct("posted_at", (-F.col("balance_after")).alias("value")))
    return ledger.groupBy("member_id", F.to_date("posted_at").alias("day")).agg(first.alias("opened"), last.alias("_last")).select(
        "member_id", "day", "opened",
        F.struct("_last.posted_at", money(-F.col("_last.value")).alias("value")).alias("closed"),
    )


def midnight_balances(ends: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """Each member's balance at the midnight that opens every day from ``first_day`` through ``last_day``.

    The nearest entry on either side gives it, the lowest balance at a tie, also for members
    whose entries all lie outside these days.  Between two neighbouring days of a member only
    the end of the first and the start of the second count, so every midnight is settled in
    the row that it comes from.
    """
    days = Window.partitionBy("member_id").orderBy("day")
    members = ends.agg(F.approx_count_distinct("member_id")).first()[0]
    around = dealt_by(ends, ["member_id"], members * ((last_day - first_day).days + 1)).select(
        "member_id", "day", "opened", "closed", F.lag("day").over(days).isNull().alias("_first"),
        F.lead("day").over(days).alias("_after"), F.lead("opened").over(days).alias("_next"))
    low, high = F.lit(first_day), F.lit(last_day)
    since = F.greatest(F.when(~F.col("_first"), F.date_add("day", 1)), low)
    until = F.least("_after", high)
    midnights = F.when(since <= until, F.sequence(since, until))

    def near(end: str) -> Column:
        distance = F.abs(micros_between(f"{end}.posted_at", day_start("business_date")))
        return F.when(F.col(end).isNotNull(), F.struct(distance.alias("distance"), F.col(f"{end}.value").alias("value")))

    # Midnights up to a member's first day have entries after them only.
    best = F.when(F.col("business_date") <= F.col("day"), near("opened")).otherwise(F.least(near("closed"), near("_next")))
    return around.select("*", F.explode(midnights).alias("business_date")).select(*KEYS, best["value"].alias("central_opening"))


def daily_flows(ledger: DataFrame, rules: WalletRules = DEFAULT_RULES) -> DataFrame:
    """Per member and day with entries: deposits, withdrawals, bonuses, money sent to local wallets, and the rest."""
    deposit, withdrawal, bonus = (F.coalesce(kind, F.lit(False)) for kind in flow_kinds(rules))
    transfer = transfer_into_key("entry_type").isNotNull() | transfer_out_key("entry_type").isNotNull()
    kind = (
        F.when(deposit, "deposit").when(withdrawal, "withdrawal").when(bonus, "bonus").when(transfer, "to_local").otherwise("other")
    )
    entries = drop_copies(
        ledger.select("entry_id", "member_id", F.to_date("posted_at").alias("business_date"), kind.alias("kind"), "amount"), "entry_id"
    )
    return entries.groupBy(*KEYS).agg(*[
        money_sum(F.when(F.col("kind") == name, -F.col("amount") if name == "to_local" else F.col("amount"))).alias(name)
        for name in ("deposit", "withdrawal", "bonus", "to_local", "other")
    ])


def central_snapshots(
    ends: DataFrame, ledger: DataFrame, first_day: dt.date, last_day: dt.date, rules: WalletRules = DEFAULT_RULES
) -> DataFrame:
    """Daily snapshots of every member's central wallet, as local wallets have them.

    ``ends`` come from :func:`day_ends` over all history, ``ledger`` holds the period's
    entries.  ``closing`` is the next day's ``opening``; ``gap`` is what the day's flows leave
    unexplained.  Members without entries on a day keep their balance.
    """
    flows = ["deposit", "withdrawal", "bonus", "to_local", "other"]
    at_midnight = midnight_balances(ends, first_day, last_day + dt.timedelta(days=1))
    opening = at_midnight.withColumnRenamed("central_opening", "opening").filter(F.col("business_date") <= F.lit(last_day))
    closing = at_midnight.select(F.date_sub("business_date", 1).alias("business_date"), "member_id", F.col("central_opening").alias("closing"))
    closing = closing.filter(F.col("business_date") >= F.lit(first_day))
    lined = line_up([opening, closing, daily_flows(ledger, rules)], ["opening", *flows, "closing"], KEYS)
    filled = lined.withColumns({c: F.coalesce(c, zero()) for c in flows})
    explained = F.col("deposit") + F.col("withdrawal") + F.col("bonus") + F.col("other") - F.col("to_local")
    return filled.select(*KEYS, "opening", *flows, "closing", money(F.col("closing") - F.col("opening") - explained).alias("gap"))


def daily_discrepancies(
    ends: DataFrame, ledger: DataFrame, snapshots: DataFrame, summary: DataFrame, members: DataFrame,
    first_day: dt.date, last_day: dt.date, k: int = 100, rules: WalletRules = DEFAULT_RULES,
) -> DataFrame:
    """The discrepancy report of every day from ``first_day`` through ``last_day`` in one plan.

    Each day lists its ``k`` members with the lowest discrepancy, as the report of a single
    day does.  ``ledger``, ``snapshots`` and ``summary`` hold these days only.
    """
    local = snapshots.filter(F.col("opening") > 0).groupBy(*KEYS).agg(money_sum("opening").alias("local_total"))
    won = summary.groupBy(*KEYS).agg(money_sum("house_revenue").alias("house_win"))
    flows = daily_flows(ledger, rules).select(*KEYS, "deposit", "withdrawal", "bonus")
    lined = line_up([flows, local, won, midnight_balances(ends, first_day, last_day)], PARTS, KEYS)
    rows = lined.select(*KEYS, *[money(F.coalesce(c, F.lit(0))).alias(c) for c in PARTS]).withColumn(
        "net_deposit", money(F.col("deposit") + F.col("withdrawal"))).withColumn(
        "discrepancy", money(F.col("net_deposit") - F.col("house_win")))
    # Spark keeps the first k of every task before the shuffle, so no task ranks a whole day.
    place = F.row_number().over(Window.partitionBy("business_date").orderBy("discrepancy", "member_id"))
    top = rows.withColumn("_place", place).filter(F.col("_place") <= k).drop("_place")
    return top.join(members.select("member_id", "member_name"), "member_id", "left")


def watchlist(reports: DataFrame) -> DataFrame:
    """Members on the daily discrepancy reports: how often, since when, and with how much."""
    latest = F.max(F.struct("business_date", "local_total", "central_opening"))
    return reports.groupBy("member_id").agg(
        F.max("member_name").alias("member_name"), F.count(F.lit(1)).alias("days_listed"),
        F.min("business_date").alias("first_day"), F.max("business_date").alias("last_day"),
        money_sum("discrepancy").alias("total_discrepancy"), F.min("discrepancy").alias("worst_discrepancy"),
        latest["local_total"].alias("local_total"), latest["central_opening"].alias("central_opening"),
    )
