"""Balance plans composed from the operators (pure: they build DataFrames, write nothing).

Bootstrap: every polled balance is brought to a common cutoff.  Between its
poll and the cutoff a wallet changes by the bets paid after the poll (a bet
in flight at the poll also returns its stake) and by the transfers with the
central wallet; zero-net provider tickets in flight at the poll refund their
stake into the opening balance.

Roll-forward: the previous day's closing becomes the opening, and the day's
house revenue from the daily summary (negated) and the day's transfers give
the delta.  A backfill produces the same snapshots for a whole range in one
plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.exprs import money, money_sum, ntz
from ledgerwise.functions.frames import NO_HINTS, SideSizes, row_count_at_most
from ledgerwise.operators.activity import (
    WALLET_KEYS,
    bet_deltas,
    bets_on_wallets,
    paid_in,
    summary_deltas,
    transfer_deltas,
    transfer_sums,
    void_bet_refunds,
    wallet_transfers,
)
from ledgerwise.operators.balances import (
    zero,
    apply_deltas,
    carry_forward,
    combine_deltas,
    roll_days,
    seeded_on_registration,
)
from ledgerwise.operators.catalog import Catalog
from ledgerwise.operators.polls import seed_new_wallets
from ledgerwise.sources.tables import Tables


def day_before(instant: dt.datetime) -> dt.date:
    """Business date of a snapshot whose cutoff is the midnight ``instant``."""
    return (instant - dt.timedelta(days=1)).date()


def bootstrap_wallets(
    clean: DataFrame, members: DataFrame, catalog: Catalog, start: dt.datetime, cutoff: dt.datetime
) -> DataFrame:
    """Clean polls plus zero wallets of newcomers, without shared products' own wallets."""
    seeds = seed_new_wallets(
        clean, members, catalog.owning_products(), start, cutoff, catalog.rules.max_broadcast_rows
    )
    return (
        clean.select(*WALLET_KEYS, "polled_at", "balance")
        .unionByName(seeds)
        .filter(~F.col("product_id").isin(*catalog.rules.shared_sources))
    )


def bootstrap_deltas(
    tables: Tables,
    catalog: Catalog,
    wallets: DataFrame,
    start: dt.datetime,
    cutoff: dt.datetime,
    sizes: SideSizes = NO_HINTS,
) -> DataFrame:
    """Combined game and transfer deltas of each wallet between its poll and the cutoff."""
    # No bet or transfer that ended before the earliest poll counts for any wallet.
    earliest = wallets.agg(F.min("polled_at")).first()[0]
    bets = paid_in(tables.between("bets", start, cutoff), start, cutoff)
    if earliest is not None:
        bets = bets.filter((F.col("paid_at") >= ntz(earliest)) | (F.col("bet_at") >= ntz(earliest)))
    game = bet_deltas(bets_on_wallets(bets, tables.members, catalog, wallets, sizes))
    moves = transfer_deltas(wallet_transfers(tables.between("ledger", earliest, cutoff), catalog), wallets, cutoff, sizes)
    return combine_deltas(game, moves)


def bootstrap_snapshot(
    tables: Tables,
    catalog: Catalog,
    clean: DataFrame,
    start: dt.datetime,
    cutoff: dt.datetime,
    rules: WalletRules = DEFAULT_RULES,
    materialize: bool = True,
    sizes: SideSizes | None = None,
) -> DataFrame:
    """The first snapshot, dated the day before ``cutoff``.

    ``clean`` is the poll extract.  The wallet set feeds four joins, so it
    is checkpointed once (``materialize``) rather than recomputed.  Unless
    ``sizes`` is given, the wallet and member sides are measured once to
    decide which joins may broadcast them.
    """
    wallets = bootstrap_wallets(clean, tables.members, catalog, start, cutoff)
    if materialize:
        wallets = wallets.checkpoint(eager=True)
    return bring_to_cutoff(tables, catalog, wallets, start, cutoff, rules, sizes)


def bring_to_cutoff(
    tables: Tables,
    catalog: Catalog,
    wallets: DataFrame,
    start: dt.datetime,
    cutoff: dt.datetime,
    rules: WalletRules = DEFAULT_RULES,
    sizes: SideSizes | None = None,
) -> DataFrame:
    """Snapshot of polled ``wallets`` at ``cutoff``: each balance plus its refunds, bets and transfers since its poll.

    ``wallets`` carry member_id, product_id, polled_at and balance and are read
    several times, so they should be checkpointed.
    """
    if sizes is None:
        sizes = SideSizes.measure(tables.members, wallets, rules.max_broadcast_rows)
    refunds = void_bet_refunds(
        tables.provider_bets, tables.members, wallets,
        rules.refund_product, rules.provider_offset_hours, sizes,
    )
    opened = (
        wallets.join(refunds.select(*WALLET_KEYS, "refund"), WALLET_KEYS, "left")
        .withColumn("opening", money(F.col("balance") + F.coalesce(F.col("refund"), zero())))
        .select(*WALLET_KEYS, "polled_at", "opening")
    )
    deltas = bootstrap_deltas(tables, catalog, wallets, start, cutoff, sizes)
    return apply_deltas(catalog.with_wallet_key(opened), deltas, day_before(cutoff))


def roll_forward_snapshot(
    previous: DataFrame,
    tables: Tables,
    catalog: Catalog,
    day: dt.date,
    rules: WalletRules = DEFAULT_RULES,
    materialize: bool = True,
) -> DataFrame:
    """Snapshot of ``day`` from the snapshot of the day before.

    One day's deltas are small next to the snapshot: with ``materialize``
    they are checkpointed once and, within the broadcast bound, broadcast
    into the join, so the previous snapshot is only scanned, never shuffled.
    """
    start = dt.datetime.combine(day, dt.time())
    end = start + dt.timedelta(days=1)
    carried = carry_forward(previous)
    seeds = seed_new_wallets(
        carried, tables.members, catalog.owning_products(), start, end, rules.max_broadcast_rows
    )
    seeds = catalog.with_wallet_key(seeds.withColumnRenamed("balance", "opening"))
    wallets = carried.unionByName(seeds.select(*carried.columns))
    game = summary_deltas(tables.between("daily_summary", start, end), catalog, day)
    moves = transfer_sums(wallet_transfers(tables.between("ledger", start, end), catalog))
    deltas = combine_deltas(game, moves)
    if materialize:
        deltas = deltas.checkpoint(eager=True)
        if row_count_at_most(deltas, rules.max_broadcast_rows):
            deltas = F.broadcast(deltas)
    return apply_deltas(wallets, deltas, day)


def range_deltas(
    tables: Tables, catalog: Catalog, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Per wallet and business day in [first_day, last_day]: the ``total`` of summary and transfer changes.

    Both kinds are summed in one grouping, so each row is shuffled once.
    """
    start = dt.datetime.combine(first_day, dt.time())
    end = dt.datetime.combine(last_day + dt.timedelta(days=1), dt.time())
    summary = tables.between("daily_summary", start, end).select("business_date", "member_id", "game_type", "house_revenue")
    game = (
        catalog.resolve_games(summary)
        .filter(F.col("product_id").isNotNull())
        .select(*WALLET_KEYS, "business_date", (-F.col("house_revenue")).alias("change"))
    )
    moves = wallet_transfers(tables.between("ledger", start, end), catalog).select(
        *WALLET_KEYS, F.to_date("posted_at").alias("business_date"), (-F.col("amount")).alias("change")
    )
    return game.unionByName(moves).groupBy(*WALLET_KEYS, "business_date").agg(money_sum("change").alias("total"))


def wallets_through(
    start_snapshot: DataFrame, members: DataFrame, catalog: Catalog, first_day: dt.date, last_day: dt.date
) -> DataFrame:
    """Wallets carried over from ``start_snapshot`` and those of members who register in the days after it.

    ``opening`` is the balance at the start of the wallet's ``first_day``.
    """
    carried = carry_forward(start_snapshot).withColumn("first_day", F.lit(first_day))
    seeds = seeded_on_registration(
        members, carried, catalog.owning_products(), first_day, last_day,
        catalog.rules.max_broadcast_rows,
    )
    seeds = catalog.with_wallet_key(seeds)
    return carried.unionByName(seeds.select(*carried.columns))


def backfill_snapshots(
    start_snapshot: DataFrame,
    tables: Tables,
    catalog: Catalog,
    first_day: dt.date,
    last_day: dt.date,
    deltas: DataFrame | None = None,
) -> DataFrame:
    """Every snapshot from ``first_day`` through ``last_day`` in one plan.

    Equal to rolling forward one day at a time from ``start_snapshot`` (the
    snapshot of the day before ``first_day``): wallets carry over, members
    registering on a day with no wallet are seeded that day, and each day's
    delta is applied.  ``deltas`` may supply precomputed per-day deltas.
    """
    wallets = wallets_through(start_snapshot, tables.members, catalog, first_day, last_day)
    if deltas is None:
        deltas = range_deltas(tables, catalog, first_day, last_day)
    return roll_days(wallets, deltas, last_day)
