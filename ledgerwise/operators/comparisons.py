"""Comparisons of computed balances and feeds with what another source recorded."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import day_start, money, money_sum, shift_hours
from ledgerwise.functions.frames import drop_copies
from ledgerwise.operators.activity import WALLET_KEYS, members_by_name
from ledgerwise.operators.polls import dedup_by_key


def wallet_drift(snapshots: DataFrame, polls: DataFrame) -> DataFrame:
    """How far each daily closing is from the wallet's next poll.

    The next poll is the earliest one at or after the midnight that ends the
    business date (ties: lowest poll_id); rows without one are left out.
    Each poll serves the midnights after the wallet's poll before it, so a
    snapshot row meets one poll and no row is ranked against all polls.
    """
    once = dedup_by_key(polls).groupBy(*WALLET_KEYS, "polled_at").agg(
        F.min_by("balance", "poll_id").alias("polled_balance")
    )
    in_time = Window.partitionBy(*WALLET_KEYS).orderBy("polled_at")
    served = once.withColumn("_after", F.lag("polled_at").over(in_time))
    midnight = day_start(F.date_add("business_date", 1))
    return (
        snapshots.select("business_date", *WALLET_KEYS, "closing")
        .join(served, WALLET_KEYS)
        .filter((midnight <= F.col("polled_at")) & (F.col("_after").isNull() | (midnight > F.col("_after"))))
        .select(
            "business_date", *WALLET_KEYS, "closing", "polled_at", "polled_balance",
            money(F.col("polled_balance") - F.col("closing")).alias("drift"),
        )
    )


def provider_feed_gap(
    provider_bets: DataFrame, bets: DataFrame, members: DataFrame, game_types: Sequence[str], offset_hours: int
) -> DataFrame:
    """Provider tickets that the bet feed lacks, per member and local day of the bet.

    Settled zero-net tickets, which the feed omits by design, do not count.
    A bet covers one ticket of the same player, times, stake and net, settled
    tickets first.  Equal tickets are counted, not paired row by row.
    """
    match = ["_name", "bet_at", "paid_at", "stake", "net"]
    zero_net = F.coalesce(F.col("is_settled") & (F.col("net") == 0), F.lit(False))
    tickets = (
        provider_bets.filter(~zero_net)
        .select(
            F.lower("player_name").alias("_name"),
            shift_hours("bet_at", offset_hours).alias("bet_at"),
            shift_hours("paid_at", offset_hours).alias("paid_at"),
            "stake", "net", "is_settled",
        )
        .groupBy(*match)
        .agg(F.count_if("is_settled").alias("_settled"), F.count_if(~F.col("is_settled")).alias("_open"))
    )
    feed = drop_copies(
        bets.filter(F.col("game_type").isin(*game_types))
        .select("bet_id", F.col("player_name").alias("_name"), "bet_at", "paid_at", "stake", "net"),
        "bet_id",
    )
    covers = feed.groupBy(*match).agg(F.count(F.lit(1)).alias("_bets"))
    none, bets_here = F.lit(0), F.coalesce("_bets", F.lit(0))
    gaps = tickets.join(covers, match, "left").select(
        "_name", F.to_date("bet_at").alias("business_date"), "stake", F.coalesce("net", F.lit(0)).alias("net"),
        F.greatest(F.col("_settled") - bets_here, none).alias("_settled"),
        F.greatest(F.col("_open") - F.greatest(bets_here - F.col("_settled"), none), none).alias("_open"),
    )
    return (
        gaps.filter(F.col("_settled") + F.col("_open") > 0)
        .join(members_by_name(members), "_name")
        .groupBy("business_date", "member_id")
        .agg(
            F.sum("_settled").alias("settled_tickets"),
            money_sum(F.col("_settled") * F.col("stake")).alias("settled_stake"),
            money_sum(F.col("_settled") * F.col("net")).alias("settled_net"),
            F.sum("_open").alias("open_tickets"),
            money_sum(F.col("_open") * F.col("stake")).alias("open_stake"),
        )
    )


def summary_feed_audit(summary: DataFrame, bets: DataFrame, members: DataFrame) -> DataFrame:
    """Days, members and game types whose summarised revenue is not that of the settled bets.

    A side without rows counts as 0.  Bets are summed per player before they
    meet the members, and both sides meet in one grouping instead of a join.
    """
    keys = ["business_date", "member_id", "game_type"]
    paid = drop_copies(bets.select("bet_id", "player_name", "game_type", "paid_at", "net"), "bet_id")
    feed = (
        paid.filter(F.col("player_name").isNotNull())
        .groupBy(F.to_date("paid_at").alias("business_date"), F.col("player_name").alias("_name"), "game_type")
        .agg(F.sum(-F.col("net")).alias("feed"))
        .join(members_by_name(members), "_name")
        .select(*keys, "feed")
    )
    both = summary.select(*keys, F.col("house_revenue").alias("summary")).unionByName(feed, allowMissingColumns=True)
    return (
        both.groupBy(*keys)
        .agg(money_sum("summary").alias("summary_revenue"), money_sum("feed").alias("feed_revenue"))
        .filter(F.col("summary_revenue") != F.col("feed_revenue"))
        .withColumn("difference", money(F.col("summary_revenue") - F.col("feed_revenue")))
    )
