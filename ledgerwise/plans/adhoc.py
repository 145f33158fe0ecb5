"""Ad-hoc questions analysts ask of the tables, written as plain DataFrame queries.

Each shows one relational building block of the reconciliation (a filter,
join, aggregation, window, sort or scalar function) on real columns, with
the shipped data's dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import (
    end_of_day,
    micros_between,
    money,
    money_sum,
    ntz,
    shift_hours,
    transfer_into_key,
    transfer_out_key,
)
from ledgerwise.functions.frames import drop_copies
from ledgerwise.functions.ordering import with_position
from ledgerwise.operators import activity, audit, polls, report
from ledgerwise.plans.daily import PERIOD
from ledgerwise.plans.jobs import WalletJobs
from ledgerwise.sources.workspace import work_dir
from ledgerwise.sources.tables import load_tables

INSTANT = dt.datetime(2026, 3, 10)
MONTH_FROM = dt.datetime(2026, 3, 1)
MONTH_UNTIL = dt.datetime(2026, 4, 1)
REFUND_GAME_TYPES = ("JadeSport", "JadeESport")


def agg_collect_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, the sorted set of products polled and its size."""
    t = load_tables(spark, folder)
    return t.wallet_polls.groupBy("member_id").agg(
        F.sort_array(F.collect_set("product_id")).alias("products"),
    ).withColumn("product_count", F.size("products").cast("long"))


def agg_conditional(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, credits, debits and the two transfer directions in one pass."""
    t = load_tables(spark, folder)
    et, amount = F.col("entry_type"), F.col("amount")
    rows = drop_copies(t.ledger.select("entry_id", "member_id", "entry_type", "amount"), "entry_id")
    return rows.groupBy("member_id").agg(
        money_sum(F.when(amount > 0, amount)).alias("credits"),
        money_sum(F.when(amount < 0, amount)).alias("debits"),
        money_sum(F.when(et.startswith("main to "), amount)).alias("transfers_in"),
        money_sum(F.when(et.endswith(" to main"), amount)).alias("transfers_out"),
    )


def agg_count_having(spark: SparkSession, folder: str) -> DataFrame:
    """Player, game type and payout instants with more than one bet row."""
    t = load_tables(spark, folder)
    return (
        t.bets.filter(F.col("player_name").isNotNull())
        .groupBy("player_name", "game_type", "paid_at")
        .agg(F.count("bet_id").alias("rows"))
        .filter(F.col("rows") > 1)
    )


def agg_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct member and product pairs holding polls."""
    t = load_tables(spark, folder)
    return t.wallet_polls.select("member_id", "product_id").distinct()


def agg_global_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Total net and count of MysteryDice bets paid 1-9 March (0 when none)."""
    t = load_tables(spark, folder)
    bets = activity.settled_bets(
        t.bets.filter(F.col("game_type") == "MysteryDice").select("bet_id", "paid_at", "net"),
        MONTH_FROM, INSTANT,
    )
    return bets.agg(money_sum("net").alias("total_net"), F.count(F.lit(1)).alias("bets"))


def agg_group_min(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, the entry distance nearest to midnight 10 March and the smallest amount."""
    t = load_tables(spark, folder)
    return t.ledger.groupBy("member_id").agg(
        F.min(F.abs(micros_between("posted_at", ntz(INSTANT)))).alias("min_distance_us"),
        F.min("amount").alias("min_amount"),
    )


def agg_group_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Stakes and net results per player and game type."""
    t = load_tables(spark, folder)
    bets = drop_copies(
        t.bets.filter(F.col("player_name").isNotNull()).select(
            "bet_id", "player_name", "game_type", "stake", "net"
        ),
        "bet_id",
    )
    return bets.groupBy("player_name", "game_type").agg(
        money_sum("stake").alias("total_stake"), money_sum("net").alias("total_net")
    )


def agg_multi(spark: SparkSession, folder: str) -> DataFrame:
    """Per wallet, transfer total, first transfer time, smallest amount and count."""
    jobs = WalletJobs(spark, folder)
    moves = activity.wallet_transfers(jobs.tables.ledger, jobs.catalog)
    return moves.groupBy("member_id", "product_id").agg(
        money_sum(-F.col("amount")).alias("total"),
        F.min("posted_at").alias("first_posted_at"),
        F.min("amount").alias("smallest"),
        F.count(F.lit(1)).alias("entries"),
    )


def window_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger entry with the member's previous closing balance."""
    jobs = WalletJobs(spark, folder)
    return audit.ledger_with_previous(jobs.tables.ledger, jobs.rules).select(
        "entry_id", "member_id", "posted_at", "balance_before", "prev_balance_after"
    )


def window_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """Each ledger entry with the member's running total of amounts."""
    jobs = WalletJobs(spark, folder)
    return audit.ledger_running_total(jobs.tables.ledger, jobs.rules).select(
        "entry_id", "member_id", "posted_at", "amount", "running_amount"
    )


def sort_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Polls by update time, missing last, with their position."""
    work_dir(spark)  # ranking keeps intermediate rows there
    t = load_tables(spark, folder)
    rows = t.wallet_polls.select("poll_id", "updated_at", "balance")
    ranked = with_position(rows, [F.col("updated_at").asc_nulls_last(), "poll_id", "balance"])
    return ranked.select("position", "poll_id", "updated_at", "balance")


def top_k(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` largest stakes on the refund product's game types, ranked."""
    t = load_tables(spark, folder)
    bets = drop_copies(
        t.bets.filter(F.col("game_type").isin(*REFUND_GAME_TYPES)).select("bet_id", "player_name", "stake"),
        "bet_id",
    )
    top = bets.orderBy(F.col("stake").desc(), F.col("bet_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("stake").desc(), F.col("bet_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "bet_id", "player_name", "stake")


def filter_compound(spark: SparkSession, folder: str) -> DataFrame:
    """Suspicious bets paid 1-9 March: winning more than the stake, zero stake or paid before placed."""
    t = load_tables(spark, folder)
    b = t.bets
    return b.filter(
        b.player_name.isNotNull()
        & (b.paid_at >= ntz(MONTH_FROM))
        & (b.paid_at < ntz(INSTANT))
        & ((b.net > b.stake) | (b.stake == 0) | (b.paid_at < b.bet_at))
    )


def filter_in_list(spark: SparkSession, folder: str) -> DataFrame:
    """Polls outside the excluded products."""
    jobs = WalletJobs(spark, folder)
    return jobs.tables.wallet_polls.filter(~F.col("product_id").isin(*jobs.rules.excluded_products))


def filter_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose player matched a member."""
    jobs = WalletJobs(spark, folder)
    names = activity.members_by_name(jobs.tables.members)
    return (
        jobs.tables.bets.select("bet_id", "player_name", "game_type")
        .join(names, F.col("player_name") == F.col("_name"), "left")
        .filter(F.col("member_id").isNotNull())
        .select("bet_id", "member_id", "game_type")
    )


def filter_time_window(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger entries of 10 March, [00:00, next 00:00)."""
    t = load_tables(spark, folder)
    return activity.posted_in(t.ledger, INSTANT, INSTANT + dt.timedelta(days=1))


def project_rename(spark: SparkSession, folder: str) -> DataFrame:
    """Raw polls reshaped into opening-balance rows."""
    t = load_tables(spark, folder)
    return (
        t.wallet_polls.withColumnRenamed("balance", "opening")
        .drop("poll_id", "updated_at")
        .withColumn("source", F.lit("poll"))
        .select("member_id", "product_id", "polled_at", "opening", "source")
    )


def conditional_update(spark: SparkSession, folder: str) -> DataFrame:
    """Per ledger row, the central balance at midnight 10 March seen from that entry."""
    t = load_tables(spark, folder)
    return t.ledger.select(
        "entry_id", "member_id", "posted_at",
        report.central_balance_at(ntz(INSTANT)).alias("central_balance"),
    )


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Polls with a missing update time filled with the poll instant."""
    t = load_tables(spark, folder)
    return t.wallet_polls.withColumn("updated_at", F.coalesce("updated_at", "polled_at"))


def join_anti(spark: SparkSession, folder: str) -> DataFrame:
    """Members with no wallet poll at all."""
    t = load_tables(spark, folder)
    return t.members.join(t.wallet_polls.select("member_id"), "member_id", "left_anti").select(
        "member_id", "registered_at"
    )


def join_asof_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Every entry tied for nearest to midnight 10 March per member, either side.

    The per-member minimum is joined back on (member, distance), so the
    join key spreads even a very active member's rows.
    """
    t = load_tables(spark, folder)
    rows = drop_copies(t.ledger.select("entry_id", "member_id", "posted_at"), "entry_id").withColumn(
        "distance_us", F.abs(micros_between("posted_at", ntz(INSTANT)))
    )
    best = rows.groupBy("member_id").agg(F.min("distance_us").alias("distance_us"))
    return rows.join(best, ["member_id", "distance_us"]).select(
        "entry_id", "member_id", "posted_at", "distance_us"
    )


def join_case_folded(spark: SparkSession, folder: str) -> DataFrame:
    """Provider tickets matched to members on the lower-cased provider name."""
    jobs = WalletJobs(spark, folder)
    names = activity.members_by_name(jobs.tables.members)
    return (
        jobs.tables.provider_bets.select("ticket_id", "player_name")
        .join(names, F.lower("player_name") == F.col("_name"), "left")
        .select("ticket_id", "player_name", "member_id")
    )


def join_cross(spark: SparkSession, folder: str) -> DataFrame:
    """Members registered in March 2026 paired with every wallet-owning product."""
    jobs = WalletJobs(spark, folder)
    newcomers = jobs.tables.members.filter(
        (F.col("registered_at") >= ntz(MONTH_FROM)) & (F.col("registered_at") < ntz(MONTH_UNTIL))
    )
    return newcomers.select("member_id", F.explode(jobs.catalog.owning_products()).alias("product_id"))


def join_interval(spark: SparkSession, folder: str) -> DataFrame:
    """Bets whose placement-to-payout span contains their wallet's poll instant."""
    jobs = WalletJobs(spark, folder)
    clean = jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)
    bets = activity.settled_bets(jobs.tables.bets, None, None)
    on_wallets = activity.bets_on_wallets(bets, jobs.tables.members, jobs.catalog, clean, jobs.sizes(clean))
    return on_wallets.filter(
        (F.col("bet_at") <= F.col("polled_at")) & (F.col("polled_at") <= F.col("paid_at"))
    ).select("bet_id", "member_id", "product_id", "polled_at", "bet_at", "paid_at", "stake", "net")


def _remapped_transfers(jobs: WalletJobs) -> DataFrame:
    moves = activity.classify_transfers(jobs.tables.ledger, jobs.catalog)
    return moves.withColumn("product_id", jobs.catalog.owner("product_id"))


def join_left_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Each transfer with its wallet's poll instant, matched on member and product."""
    jobs = WalletJobs(spark, folder)
    clean = jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)
    return _remapped_transfers(jobs).join(
        clean.select("member_id", "product_id", "polled_at"), ["member_id", "product_id"], "left"
    ).select("entry_id", "member_id", "product_id", "polled_at")


def join_left_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each bet with its wallet key from the game map, null when the map lacks it."""
    jobs = WalletJobs(spark, folder)
    games = jobs.tables.game_map.select(F.col("game_type").alias("_g"), "wallet_key")
    return (
        jobs.tables.bets.select("bet_id", "game_type")
        .join(games, F.col("game_type") == F.col("_g"), "left")
        .select("bet_id", "game_type", "wallet_key")
    )


def join_range_since(spark: SparkSession, folder: str) -> DataFrame:
    """Each wallet's transfers at or after its own poll instant."""
    jobs = WalletJobs(spark, folder)
    clean = jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)
    return (
        _remapped_transfers(jobs)
        .join(clean.select("member_id", "product_id", "polled_at"), ["member_id", "product_id"])
        .filter(F.col("posted_at") >= F.col("polled_at"))
        .select("entry_id", "member_id", "product_id", "posted_at", "polled_at", "amount")
    )


def union_by_name(spark: SparkSession, folder: str) -> DataFrame:
    """Extract wallets with the seeded zero wallets appended by column name."""
    jobs = WalletJobs(spark, folder)
    clean = jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)
    seeds = polls.seed_new_wallets(
        clean, jobs.tables.members, jobs.catalog.owning_products(), PERIOD.start, PERIOD.cutoff
    )
    return clean.unionByName(seeds, allowMissingColumns=True).select(*polls.POLL_COLUMNS)


def union_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """Two overlapping ledger day extracts appended without identical rows."""
    t = load_tables(spark, folder)
    a = activity.posted_in(t.ledger, dt.datetime(2026, 3, 9), dt.datetime(2026, 3, 11))
    b = activity.posted_in(t.ledger, dt.datetime(2026, 3, 10), dt.datetime(2026, 3, 12))
    return a.unionByName(b).distinct()


def set_except(spark: SparkSession, folder: str) -> DataFrame:
    """Game types of the bets in neither the game map nor the product names."""
    t = load_tables(spark, folder)
    return (
        t.bets.select("game_type")
        .subtract(t.game_map.select("game_type"))
        .subtract(t.products.select(F.col("name").alias("game_type")))
    )


def fn_date_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Business-day bounds and provider clock per payout."""
    t = load_tables(spark, folder)
    day = F.to_date("paid_at")
    return t.bets.select(
        "bet_id",
        day.alias("business_date"),
        day.cast("timestamp_ntz").alias("day_start"),
        F.date_add(day, 1).cast("timestamp_ntz").alias("day_end"),
        end_of_day(day).alias("as_of"),
        F.date_sub(day, 1).alias("prev_day"),
        shift_hours("paid_at", -8).alias("provider_paid_at"),
    )


def fn_date_parse_format(spark: SparkSession, folder: str) -> DataFrame:
    """Month and snapshot-day keys for each posting date."""
    t = load_tables(spark, folder)
    days = t.ledger.select(F.to_date("posted_at").alias("posted_date")).distinct()
    month_key = F.date_format("posted_date", "yyyyMM")
    return days.select(
        "posted_date",
        month_key.alias("month_key"),
        F.date_format(F.date_add("posted_date", 1), "yyyyMMdd").alias("day_key"),
        F.to_date(month_key, "yyyyMM").alias("month_first"),
    )


def fn_first_present(spark: SparkSession, folder: str) -> DataFrame:
    """Per exact transfer entry, the first wallet key present among both directions."""
    t = load_tables(spark, folder)
    rows = drop_copies(t.ledger.select("entry_id", "entry_type"), "entry_id").select(
        "entry_id",
        transfer_into_key("entry_type").alias("into_key"),
        transfer_out_key("entry_type").alias("out_key"),
    )
    chosen = F.coalesce(F.nullif("into_key", F.lit("")), F.nullif("out_key", F.lit("")))
    return rows.filter(F.col("into_key").isNotNull() | F.col("out_key").isNotNull()).withColumn(
        "chosen_key", chosen
    )


def fn_map_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Each bet game type looked up in the inverted game map, with its key's list size.

    A game type listed under several keys takes the first of them by name.
    """
    jobs = WalletJobs(spark, folder)
    gm = jobs.tables.game_map
    sizes = gm.groupBy("wallet_key").agg(F.count_distinct("game_type").cast("int").alias("key_game_count"))
    inverted = gm.groupBy(F.col("game_type").alias("_g")).agg(F.min("wallet_key").alias("wallet_key")).join(
        sizes, "wallet_key")
    return (
        jobs.tables.bets.select("game_type").distinct()
        .join(inverted, F.col("game_type") == F.col("_g"), "left")
        .select("game_type", "wallet_key", "key_game_count")
    )


def fn_money_arithmetic(spark: SparkSession, folder: str) -> DataFrame:
    """Per bet, the house result, the payout with stake and the lost share of the stake."""
    t = load_tables(spark, folder)
    payout = F.col("stake") + F.col("net")
    return t.bets.select(
        "bet_id",
        money(-F.col("net")).alias("house"),
        money(payout).alias("payout"),
        money(F.col("stake") - payout).alias("loss_share"),
    )


def fn_string(spark: SparkSession, folder: str) -> DataFrame:
    """Each entry type lower-cased, tested for transfer text and stripped of it."""
    t = load_tables(spark, folder)
    et = F.col("entry_type")
    has_into, has_out = et.contains("main to"), et.contains(" to main")
    return t.ledger.select("entry_type").distinct().select(
        "entry_type",
        F.lower(et).alias("lowered"),
        has_into.alias("has_main_to"),
        F.when(has_into, F.replace(et, F.lit("main to "), F.lit(""))).alias("key_main_to"),
        has_out.alias("has_to_main"),
        F.when(has_out, F.replace(et, F.lit(" to main"), F.lit(""))).alias("key_to_main"),
    )


def fn_time_distance(spark: SparkSession, folder: str) -> DataFrame:
    """How long each bet stayed open, and whether it was paid before placed."""
    t = load_tables(spark, folder)
    return t.bets.select(
        "bet_id",
        F.abs(micros_between("bet_at", "paid_at")).alias("open_us"),
        (F.col("paid_at") < F.col("bet_at")).alias("reversed"),
    )
