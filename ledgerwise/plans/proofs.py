"""Proofs over the shipped tables: do balances add up over the month, and if not, why."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwise.operators import activity, audit, proofs
from ledgerwise.plans.audits import FEED_END
from ledgerwise.plans.daily import DAY, LAST_DAY, PERIOD
from ledgerwise.plans.jobs import WalletJobs, day_span
from ledgerwise.sources.activity import ACTIVITY, ActivityStore
from ledgerwise.sources.files import ledger_month_scan, write_ledger_months
from ledgerwise.sources.stores import read_snapshots

REANCHOR_DAY = dt.date(2026, 3, 23)
REPOLLED = (dt.datetime(2026, 3, 17), dt.datetime(2026, 3, 20))


def activity_store_load(spark: SparkSession, folder: str) -> DataFrame:
    """Store ledger, bets and daily summary by date, and return the control totals of every day."""
    jobs = WalletJobs(spark, folder)
    store = ActivityStore(spark, f"{jobs.out}/activity")
    for name in ACTIVITY:
        store.add(name, jobs.tables.read(name))
    return store.control_totals(jobs.tables)


def member_money_proof(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, what central ledger, local wallets and game results leave unexplained from 10 to 31 March."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    snapshots = jobs.catalog.owned(jobs.backfill(DAY, LAST_DAY))
    months = f"{jobs.out}/ledger_months"
    write_ledger_months(jobs.tables.ledger, months)
    span = day_span(DAY, LAST_DAY)
    return proofs.member_money_proof(
        ledger_month_scan(spark, months, *span), snapshots, jobs.tables.between("daily_summary", *span), DAY, LAST_DAY
    )


def negative_wallet_causes(spark: SparkSession, folder: str) -> DataFrame:
    """Every wallet below zero on 31 March, since when it is, and the causes on record."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    jobs.backfill(DAY, LAST_DAY)
    snapshots = jobs.catalog.owned(read_snapshots(spark, jobs.snapshot_store))
    negative = proofs.negative_runs(snapshots, LAST_DAY).checkpoint(eager=True)
    t, sizes = jobs.tables, jobs.sizes(negative)
    bets = t.between("bets", *day_span(DAY, LAST_DAY))
    return proofs.negative_wallet_causes(
        negative,
        activity.bets_on_wallets(bets, t.members, jobs.catalog, negative, sizes),
        audit.ledger_gaps(t.ledger, jobs.rules),
        audit.duplicate_payouts(t.bets, t.members, PERIOD.start, FEED_END, sizes),
        jobs.catalog,
    )


def wallet_reanchor(spark: SparkSession, folder: str) -> DataFrame:
    """The balances of 23 March restated from the polls of 17 to 19 March, with every wallet's drift."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    jobs.backfill(DAY, REANCHOR_DAY)
    restated = jobs.reanchor(REANCHOR_DAY, *REPOLLED, PERIOD.start)
    return restated.select(
        "business_date", "member_id", "product_id", "polled_at", "rolled", "repolled", "correction", "closing"
    )
