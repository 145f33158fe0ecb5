"""The balance jobs with broadcasting of member- and wallet-sized sides turned off.

On a large cluster those sides do not fit a broadcast and take shuffle joins
(where adaptive execution splits skewed partitions); the results must not
change.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwise.config import WalletRules
from ledgerwise.functions import frames
from ledgerwise.functions.frames import SideSizes
from ledgerwise.operators.activity import bets_on_wallets, transfer_deltas
from ledgerwise.operators.balances import roll_days
from ledgerwise.plans import daily, daily_sql
from ledgerwise.plans.jobs import WalletJobs
from tests.compare import assert_same, duck


@pytest.fixture()
def no_broadcast(spark):
    keys = ["spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"]
    old = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    yield WalletRules(max_broadcast_rows=0)
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_roll_forward_and_backfill_without_broadcasts(spark, data_dir, no_broadcast):
    folder = f"{data_dir}/sf0.01"
    jobs = WalletJobs(spark, folder, rules=no_broadcast)
    boot = jobs.bootstrap(daily.PERIOD)
    con = duck(folder)
    assert_same(boot, con, daily_sql.BOOTSTRAP_SNAPSHOT_SQL)
    assert_same(jobs.roll_forward(daily.DAY), con, daily_sql.ROLL_FORWARD_SNAPSHOT_SQL)
    assert_same(jobs.backfill(daily.DAY, daily.LAST_DAY), con, daily_sql.BACKFILL_SNAPSHOTS_SQL)


def test_salted_bet_join_matches(spark, data_dir, no_broadcast):
    """Tiny hot-pair bound: most (player, product) pairs are salted."""
    folder = f"{data_dir}/sf0.01"
    rules = WalletRules(max_broadcast_rows=0, hot_key_rows=20, salt_buckets=5)
    jobs = WalletJobs(spark, folder, rules=rules)
    assert_same(jobs.bootstrap(daily.PERIOD), duck(folder), daily_sql.BOOTSTRAP_SNAPSHOT_SQL)


def test_transfers_of_a_dominant_wallet_are_summed_before_they_are_joined(spark):
    # Made-up transfers: wallet 1 holds nine in ten, some at the very instant of a poll within an hour.
    start, cutoff = dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 5)
    at = F.timestamp_add("MINUTE", (F.col("id") % 8000).cast("int"), F.lit(str(start)).cast("timestamp_ntz"))
    transfers = spark.range(40_000).select(
        F.when(F.col("id") % 10 > 0, 1).otherwise(F.col("id") % 7).alias("member_id"), F.lit(11).alias("product_id"), at.alias("posted_at"),
        F.when(F.col("id") % 3 == 0, "in").otherwise("out").alias("direction"), (F.col("id") % 100).cast("decimal(18,2)").alias("amount"))
    polls = [(m, 11, start + dt.timedelta(days=1, minutes=10 * m)) for m in range(6)]
    wallets = spark.createDataFrame(polls, "member_id long, product_id int, polled_at timestamp_ntz")
    summed, joined = (transfer_deltas(transfers, wallets, cutoff, SideSizes(wallets_fit=fit)) for fit in (False, True))
    assert sorted(map(str, summed.collect())) == sorted(map(str, joined.collect()))
    plan = summed._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join") == 2 and "_hour" in plan


def test_wallets_and_their_deltas_are_dealt_to_the_tasks_that_all_days_need(spark, monkeypatch):
    monkeypatch.setattr(frames, "TASK_ROWS", 20)
    first, last = dt.date(2026, 3, 10), dt.date(2026, 3, 14)
    keys = [F.col("id").alias("member_id"), (F.col("id") % 3).cast("int").alias("product_id")]
    opened = [F.lit("keno").alias("wallet_key"), F.lit(str(first)).cast("timestamp_ntz").alias("polled_at")]
    start = [F.lit(first).alias("first_day"), F.lit(5).cast("decimal(18,2)").alias("opening")]
    deltas = spark.range(20).select(*keys, F.lit(last).alias("business_date"), F.lit(2).cast("decimal(18,2)").alias("total"))
    rolled = roll_days(spark.range(40).select(*keys, *opened, *start), deltas, last)
    plan = rolled._jdf.queryExecution().executedPlan().toString()
    # 40 wallets over 5 days need 10 tasks of 20 rows, and nothing else is shuffled.
    assert plan.count("Exchange hashpartitioning") == plan.count(", 10), REPARTITION_BY_NUM") == 2
    assert rolled.count() == 200 and rolled.agg(F.sum("closing")).first()[0] == 1040


def test_bets_meet_their_wallets_once_each_after_a_single_shuffle(spark, data_dir, no_broadcast):
    jobs = WalletJobs(spark, f"{data_dir}/sf0.001", rules=no_broadcast)
    clean = jobs.poll_extract(daily.PERIOD.poll_first, daily.PERIOD.poll_last)
    bets = jobs.tables.bets
    joined = bets_on_wallets(bets.unionByName(bets), jobs.tables.members, jobs.catalog, clean)
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning(player_name" in plan and "Exchange hashpartitioning(bet_id" not in plan
    assert joined.count() == joined.select("bet_id").distinct().count() > 0
