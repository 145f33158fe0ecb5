"""The reconciliation of the shipped tables, as runnable entry points.

Each function takes a Spark session and the folder holding the input tables
and returns the job's result.  The dates are those of the shipped data: the
local wallets were polled between 1 and 6 March 2026, bets count from
25 February, the first snapshot closes 9 March (cutoff midnight 10 March),
and daily snapshots then run through 31 March.  Outputs go to a fresh folder
under the session's shared work folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.operators import report as report_ops
from ledgerwise.operators.audit import closing_differences
from ledgerwise.plans.jobs import Period, WalletJobs
from ledgerwise.schemas import SNAPSHOT
from ledgerwise.sources.feather import feather_scan, feather_write
from ledgerwise.sources.stores import read_history, read_snapshot, read_snapshots

PERIOD = Period(
    poll_first=dt.datetime(2026, 3, 1),
    poll_last=dt.datetime(2026, 3, 6, 23, 59, 59),
    start=dt.datetime(2026, 2, 25),
    cutoff=dt.datetime(2026, 3, 10),
)
DAY = dt.date(2026, 3, 10)
LAST_DAY = dt.date(2026, 3, 31)
CHECK_DAY = dt.date(2026, 3, 24)


def wallet_poll_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Clean poll table: in range, one row per poll id, corrected, one poll per wallet."""
    return WalletJobs(spark, folder).poll_extract(PERIOD.poll_first, PERIOD.poll_last)


def wallet_bootstrap(spark: SparkSession, folder: str) -> DataFrame:
    """First snapshot: every polled balance brought to the 10 March cutoff."""
    return WalletJobs(spark, folder).bootstrap(PERIOD)


def wallet_roll_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshot of 10 March rolled forward from the bootstrap snapshot."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    return jobs.roll_forward(DAY)


def wallet_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Every daily snapshot from 10 to 31 March in one plan."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    return jobs.backfill(DAY, LAST_DAY)


def daily_close(spark: SparkSession, folder: str) -> DataFrame:
    """Close 10 March: snapshot, discrepancy report history and newly negative audit."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    return jobs.daily_close(DAY)


def revenue_discrepancy_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 100 members of 10 March whose net deposits fall furthest below the house's win."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    snap = jobs.roll_forward(DAY)
    return jobs.publish_report(DAY, snap)


def bootstrap_roll_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets whose 24 March closing differs between rolling forward and bootstrapping directly."""
    rolled_jobs = WalletJobs(spark, folder)
    rolled_jobs.bootstrap(PERIOD)
    rolled_jobs.backfill(DAY, CHECK_DAY)
    rolled = read_snapshot(spark, rolled_jobs.snapshot_store, CHECK_DAY)
    direct_jobs = WalletJobs(spark, folder)
    direct = direct_jobs.bootstrap(PERIOD.with_cutoff(dt.datetime.combine(CHECK_DAY, dt.time()) + dt.timedelta(days=1)))
    return closing_differences(rolled, direct)


def snapshot_store(spark: SparkSession, folder: str) -> DataFrame:
    """The snapshot store after the bootstrap, the 10 March roll and a rerun of that roll."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    jobs.roll_forward(DAY)
    jobs.roll_forward(DAY)
    return read_snapshots(spark, jobs.snapshot_store)


def history_append(spark: SparkSession, folder: str) -> DataFrame:
    """The report history after appending 10 March twice and then 11 March."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    day10 = jobs.roll_forward(DAY)
    jobs.publish_report(DAY, day10)
    jobs.publish_report(DAY, day10)
    next_day = DAY + dt.timedelta(days=1)
    jobs.publish_report(next_day, jobs.roll_forward(next_day))
    return read_history(spark, jobs.history_path)


def feather_export(spark: SparkSession, folder: str) -> DataFrame:
    """The bootstrap snapshot written as Feather files (one per task) and read back."""
    jobs = WalletJobs(spark, folder)
    snap = jobs.bootstrap(PERIOD)
    path = f"{jobs.out}/feather_snapshot"
    feather_write(snap, path)
    return feather_scan(spark, path, SNAPSHOT)


def member_exposure(spark: SparkSession, folder: str) -> DataFrame:
    """Per member at the end of 10 March: local wallet closings plus the central balance."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    return report_ops.member_exposure(jobs.roll_forward(DAY), jobs.tables.ledger, DAY)


def daily_wallet_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Per day from 10 to 31 March: wallet counts and money totals of the daily snapshots."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    return report_ops.daily_wallet_kpis(jobs.backfill(DAY, LAST_DAY))
