"""The central wallet over the shipped tables, day by day from 10 to 31 March."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.operators import central
from ledgerwise.plans.daily import DAY, LAST_DAY, PERIOD
from ledgerwise.plans.jobs import WalletJobs, day_span
from ledgerwise.sources.stores import history_append, overwrite_partitions, read_history, read_partitioned, together_by_day


def central_wallet_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Daily snapshots of every member's central wallet; a rerun replaces its days."""
    jobs = WalletJobs(spark, folder)
    ledger = jobs.tables.between("ledger", *day_span(DAY, LAST_DAY))
    ends = central.day_ends(jobs.tables.ledger).checkpoint(eager=True)
    snapshots = central.central_snapshots(ends, ledger, DAY, LAST_DAY, jobs.rules)
    store = f"{jobs.out}/central_snapshots"
    overwrite_partitions(together_by_day(snapshots), store, "business_date")
    return read_partitioned(spark, store, snapshots.schema, "business_date")


def discrepancy_watchlist(spark: SparkSession, folder: str) -> DataFrame:
    """Members on the discrepancy reports of the month; all reports are added to the history."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    snapshots = jobs.backfill(DAY, LAST_DAY)
    span = day_span(DAY, LAST_DAY)
    reports = central.daily_discrepancies(
        central.day_ends(jobs.tables.ledger).checkpoint(eager=True), jobs.tables.between("ledger", *span), snapshots,
        jobs.tables.between("daily_summary", *span), jobs.tables.members, DAY, LAST_DAY, rules=jobs.rules,
    )
    history_append(reports, jobs.history_path)
    return central.watchlist(read_history(spark, jobs.history_path))
