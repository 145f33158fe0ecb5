"""Reruns change nothing, and statements explain the bootstrap balances."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwise.operators import activity, audit
from ledgerwise.plans.daily import DAY, LAST_DAY, PERIOD
from ledgerwise.plans.jobs import WalletJobs
from ledgerwise.sources import stores
from ledgerwise.sources.stores import read_history, read_snapshots


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_daily_close_rerun_is_idempotent(spark, data_dir):
    jobs = WalletJobs(spark, f"{data_dir}/sf0.001")
    jobs.bootstrap(PERIOD)
    first = _rows(jobs.daily_close(DAY))
    history = _rows(read_history(spark, jobs.history_path))
    audit_rows = _rows(spark.read.parquet(jobs.audit_store))
    second = _rows(jobs.daily_close(DAY))
    assert first == second
    assert history == _rows(read_history(spark, jobs.history_path))
    assert audit_rows == _rows(spark.read.parquet(jobs.audit_store))
    assert 0 < len(history) <= 100


def test_backfill_rerun_replaces_its_days_only(spark, data_dir):
    jobs = WalletJobs(spark, f"{data_dir}/sf0.001")
    jobs.bootstrap(PERIOD)
    last = DAY + dt.timedelta(days=4)
    jobs.backfill(DAY, last)
    before = _rows(read_snapshots(spark, jobs.snapshot_store))
    jobs.backfill(DAY + dt.timedelta(days=2), last)
    assert before == _rows(read_snapshots(spark, jobs.snapshot_store))


def test_statement_ends_on_the_bootstrap_closing(spark, data_dir):
    jobs = WalletJobs(spark, f"{data_dir}/sf0.01")
    snap = jobs.bootstrap(PERIOD)
    clean = jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)
    t = jobs.tables
    bets = activity.settled_bets(t.bets, PERIOD.start, PERIOD.cutoff)
    on_wallets = activity.bets_on_wallets(bets, t.members, jobs.catalog, clean)
    moves = activity.wallet_transfers(t.ledger, jobs.catalog, until=PERIOD.cutoff)
    statement = audit.wallet_statement(clean, on_wallets, moves, PERIOD.cutoff)
    last = Window.partitionBy("member_id", "product_id").orderBy(
        F.col("event_at").desc(), F.col("source").desc(), F.col("source_id").desc()
    )
    ends = statement.withColumn("n", F.row_number().over(last)).filter("n = 1").select(
        "member_id", "product_id", "balance"
    )
    reversed_wallets = on_wallets.filter(F.col("paid_at") < F.col("bet_at")).select("member_id", "product_id")
    refunds = activity.void_bet_refunds(
        t.provider_bets, t.members, clean, jobs.rules.refund_product, jobs.rules.provider_offset_hours
    )
    expected = (
        snap.join(refunds, ["member_id", "product_id"], "left")
        .select("member_id", "product_id", (F.col("closing") - F.coalesce("refund", F.lit(0))).alias("want"))
    )
    checked = ends.join(reversed_wallets.distinct(), ["member_id", "product_id"], "left_anti").join(
        expected, ["member_id", "product_id"]
    )
    assert checked.count() > 100
    assert checked.filter(F.col("balance") != F.col("want")).count() == 0


def test_backfill_shuffles_wallets_and_not_their_days(spark, data_dir, tmp_path, monkeypatch):
    jobs = WalletJobs(spark, f"{data_dir}/sf0.001", out_dir=str(tmp_path / "run"))
    jobs.bootstrap(PERIOD)
    plans = []
    monkeypatch.setattr(stores, "overwrite_partitions", lambda rows, *_: plans.append(rows._jdf.queryExecution().executedPlan().toString()))
    jobs.backfill(DAY, LAST_DAY)
    above, below = plans[0].split("Generate explode(sequence", 1)
    assert "Exchange" not in above and "Exchange" in below
