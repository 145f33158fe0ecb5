"""Single steps of the reconciliation, each runnable on its own.

They run over the shipped tables with the dates of :mod:`ledgerwise.plans.daily`
and expose the intermediate results the balance jobs are built from, for
inspection and for checking each rule in isolation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import money
from ledgerwise.operators import activity, balances, polls, report
from ledgerwise.operators.catalog import game_product_map as _game_product_map
from ledgerwise.operators.catalog import product_catalog as _product_catalog
from ledgerwise.plans.daily import DAY, PERIOD
from ledgerwise.plans.jobs import WalletJobs
from ledgerwise.plans.wallets import day_before


def _extract(jobs: WalletJobs) -> DataFrame:
    return jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Wallet products and their wallet keys."""
    jobs = WalletJobs(spark, folder)
    return _product_catalog(jobs.tables.products, jobs.rules)


def game_product_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every game type with its wallet key and product."""
    jobs = WalletJobs(spark, folder)
    catalog = _product_catalog(jobs.tables.products, jobs.rules)
    return _game_product_map(jobs.tables.game_map, catalog, jobs.rules)


def dedup_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One wallet poll per poll id, all dates."""
    jobs = WalletJobs(spark, folder)
    return polls.dedup_by_key(jobs.tables.wallet_polls)


def balance_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Hand corrections applied to every deduplicated poll, all dates."""
    jobs = WalletJobs(spark, folder)
    fixed = polls.balance_corrections(polls.dedup_by_key(jobs.tables.wallet_polls), jobs.tables.corrections)
    return fixed.select("poll_id", "member_id", "product_id", "balance", "corrections_applied")


def repeated_wallet_polls(spark: SparkSession, folder: str) -> DataFrame:
    """Wallets of the poll window that hold more than one poll id."""
    jobs = WalletJobs(spark, folder)
    return polls.repeated_wallet_polls(jobs.tables.wallet_polls, PERIOD.poll_first, PERIOD.poll_last)


def seed_new_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Extract wallets plus zero wallets of members registered since the start with none."""
    jobs = WalletJobs(spark, folder)
    clean = _extract(jobs)
    seeds = polls.seed_new_wallets(
        clean, jobs.tables.members, jobs.catalog.owning_products(), PERIOD.start, PERIOD.cutoff
    )
    cols = ["member_id", "product_id", "polled_at", "balance"]
    return clean.select(*cols, F.lit(False).alias("seeded")).unionByName(
        seeds.select(*cols, F.lit(True).alias("seeded"))
    )


def fill_missing_wallets(spark: SparkSession, folder: str) -> DataFrame:
    """Zero wallets a member with some wallets lacks, dated at the member's first poll."""
    jobs = WalletJobs(spark, folder)
    return polls.fill_missing_wallets(_extract(jobs), jobs.catalog.owning_products())


def shared_wallet_remap(spark: SparkSession, folder: str) -> DataFrame:
    """Resolved transfers sent to the owning wallet, and polls minus the sharing product's."""
    jobs = WalletJobs(spark, folder)
    moves = activity.wallet_transfers(jobs.tables.ledger, jobs.catalog).select(
        F.lit("transfer").alias("source"), F.col("entry_id").alias("id"), "member_id", "product_id"
    )
    kept = jobs.tables.wallet_polls.filter(
        ~F.col("product_id").isin(*jobs.rules.shared_sources)
    ).select(F.lit("poll").alias("source"), F.col("poll_id").alias("id"), "member_id", "product_id")
    return moves.unionByName(kept)


def classify_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Ledger transfers with direction, wallet key and product."""
    jobs = WalletJobs(spark, folder)
    return activity.classify_transfers(jobs.tables.ledger, jobs.catalog)


def _transfer_deltas(jobs: WalletJobs) -> DataFrame:
    moves = activity.wallet_transfers(jobs.tables.ledger, jobs.catalog, until=PERIOD.cutoff)
    clean = _extract(jobs)
    return activity.transfer_deltas(moves, clean, PERIOD.cutoff, jobs.sizes(clean))


def transfer_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract wallet, transfers between its poll and the cutoff."""
    return _transfer_deltas(WalletJobs(spark, folder))


def _window_bets(jobs: WalletJobs) -> DataFrame:
    return activity.settled_bets(jobs.tables.bets, PERIOD.start, PERIOD.cutoff)


def attribute_bets(spark: SparkSession, folder: str) -> DataFrame:
    """Bets of the bootstrap window with member, product and wallet poll instant."""
    jobs = WalletJobs(spark, folder)
    clean = _extract(jobs)
    return activity.attribute_bets(
        _window_bets(jobs), jobs.tables.members, jobs.catalog, clean, jobs.sizes(clean)
    )


def _bet_deltas(jobs: WalletJobs) -> DataFrame:
    clean = _extract(jobs)
    attributed = activity.bets_on_wallets(
        _window_bets(jobs), jobs.tables.members, jobs.catalog, clean, jobs.sizes(clean)
    )
    return activity.bet_deltas(attributed)


def bet_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per extract wallet, in-flight and later bet changes."""
    return _bet_deltas(WalletJobs(spark, folder))


def summary_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Per wallet, the negated house revenue of the first rolled day."""
    jobs = WalletJobs(spark, folder)
    return activity.summary_deltas(jobs.tables.daily_summary, jobs.catalog, DAY)


def _combined(jobs: WalletJobs) -> DataFrame:
    return balances.combine_deltas(_bet_deltas(jobs), _transfer_deltas(jobs))


def combine_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Bet and transfer deltas of the extract wallets in one row per wallet."""
    return _combined(WalletJobs(spark, folder))


def apply_deltas(spark: SparkSession, folder: str) -> DataFrame:
    """Extract wallets (without the sharing product's) closed with their combined deltas."""
    jobs = WalletJobs(spark, folder)
    wallets = (
        _extract(jobs)
        .filter(~F.col("product_id").isin(*jobs.rules.shared_sources))
        .select("member_id", "product_id", F.lit(None).cast("string").alias("wallet_key"),
                "polled_at", F.col("balance").alias("opening"))
    )
    snap = balances.apply_deltas(wallets, _combined(jobs), day_before(PERIOD.cutoff))
    return snap.select("member_id", "product_id", "opening", "delta", "closing", "as_of")


def void_bet_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds of zero-net provider tickets in flight at the refund product's poll."""
    jobs = WalletJobs(spark, folder)
    clean = _extract(jobs)
    return activity.void_bet_refunds(
        jobs.tables.provider_bets, jobs.tables.members, clean,
        jobs.rules.refund_product, jobs.rules.provider_offset_hours, jobs.sizes(clean),
    )


def join_update_from(spark: SparkSession, folder: str) -> DataFrame:
    """Extract wallet balances with the provider refunds added where they match."""
    jobs = WalletJobs(spark, folder)
    clean = _extract(jobs)
    refunds = activity.void_bet_refunds(
        jobs.tables.provider_bets, jobs.tables.members, clean,
        jobs.rules.refund_product, jobs.rules.provider_offset_hours, jobs.sizes(clean),
    )
    return clean.join(refunds, ["member_id", "product_id"], "left").select(
        "member_id", "product_id",
        money(F.col("balance") + F.coalesce(F.col("refund"), F.lit(0))).alias("balance"),
    )


def carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """The bootstrap snapshot turned into the next day's opening wallets."""
    jobs = WalletJobs(spark, folder)
    return balances.carry_forward(jobs.bootstrap(PERIOD))


def cash_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Deposits, withdrawals and bonuses per member on the first rolled day."""
    jobs = WalletJobs(spark, folder)
    return report.cash_flows(jobs.tables.ledger, DAY, jobs.rules)


def positive_wallet_total(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, positive opening balances of the first rolled day."""
    jobs = WalletJobs(spark, folder)
    jobs.bootstrap(PERIOD)
    return report.positive_wallet_total(jobs.roll_forward(DAY))


def daily_win_loss(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, house revenue of the first rolled day."""
    jobs = WalletJobs(spark, folder)
    return report.daily_win_loss(jobs.tables.daily_summary, DAY)


def opening_central_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per member, the central balance at midnight opening the first rolled day."""
    jobs = WalletJobs(spark, folder)
    return report.opening_central_balance(jobs.tables.ledger, DAY)


def join_full_outer(spark: SparkSession, folder: str) -> DataFrame:
    """The day's cash flows, win/loss and central opening balance lined up per member."""
    jobs = WalletJobs(spark, folder)
    t = jobs.tables
    return report.line_up(
        [
            report.cash_flows(t.ledger, DAY, jobs.rules),
            report.daily_win_loss(t.daily_summary, DAY),
            report.opening_central_balance(t.ledger, DAY),
        ],
        ["deposit", "withdrawal", "bonus", "house_win", "central_opening"],
    )
