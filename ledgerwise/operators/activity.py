"""Activity that moves local wallet balances: transfers, bets, daily summaries, refunds.

Sign conventions: a bet's ``net`` is from the member's side and excludes the
returned stake; ``house_revenue`` is from the house's side; a ledger
``amount`` is from the central wallet's side.  So a local wallet changes by
``net``, by ``-house_revenue`` and by ``-amount`` of its transfers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import WalletRules
from ledgerwise.functions.exprs import (
    money,
    money_sum,
    ntz,
    shift_hours,
    transfer_into_key,
    transfer_out_key,
)
from ledgerwise.functions.frames import NO_HINTS, SideSizes, crowded_groups, drop_copies, key_group
from ledgerwise.operators.catalog import Catalog
from ledgerwise.schemas import TS

WALLET_KEYS = ["member_id", "product_id"]


def posted_in(ledger: DataFrame, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
    """Ledger rows with ``since <= posted_at < until`` (either bound optional)."""
    if since is not None:
        ledger = ledger.filter(F.col("posted_at") >= ntz(since))
    if until is not None:
        ledger = ledger.filter(F.col("posted_at") < ntz(until))
    return ledger


def classify_transfers(
    ledger: DataFrame,
    catalog: Catalog,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Transfers between the main wallet and a local wallet, each entry once.

    ``direction`` is 'in' for an exact 'main to <key>' and 'out' for an exact
    '<key> to main'; ``product_id`` is the catalog product holding the key
    (null if none), before shared-wallet remapping.
    """
    into, out = transfer_into_key("entry_type"), transfer_out_key("entry_type")
    rows = (
        posted_in(ledger, since, until)
        .select("entry_id", "member_id", "posted_at", "entry_type", "amount")
        .withColumn("_into", into)
        .withColumn("_out", out)
        .filter(F.col("_into").isNotNull() | F.col("_out").isNotNull())
        .select(
            "entry_id",
            "member_id",
            "posted_at",
            F.when(F.col("_into").isNotNull(), F.lit("in")).otherwise(F.lit("out")).alias("direction"),
            F.coalesce("_into", "_out").alias("wallet_key"),
            "amount",
        )
    )
    rows = catalog.resolve_keys(drop_copies(rows, "entry_id"), "wallet_key")
    return rows.select(
        "entry_id", "member_id", "posted_at", "direction", "wallet_key", "product_id", "amount"
    )


def wallet_transfers(
    ledger: DataFrame,
    catalog: Catalog,
    since: dt.datetime | None = None,
    until: dt.datetime | None = None,
) -> DataFrame:
    """Resolved transfers with shared products remapped to the owning wallet."""
    return (
        classify_transfers(ledger, catalog, since, until)
        .withColumn("product_id", catalog.owner("product_id"))
        .filter(F.col("product_id").isNotNull())
    )


def transfer_sums(transfers: DataFrame, keys: list[str] = WALLET_KEYS) -> DataFrame:
    """Per group: transfer_in, transfer_out and total as changes to the local balance."""
    neg = -F.col("amount")
    return transfers.groupBy(*keys).agg(
        money_sum(F.when(F.col("direction") == "in", neg)).alias("transfer_in"),
        money_sum(F.when(F.col("direction") == "out", neg)).alias("transfer_out"),
        money_sum(neg).alias("total"),
    )


def transfer_deltas(
    transfers: DataFrame, wallets: DataFrame, cutoff: dt.datetime, sizes: SideSizes = NO_HINTS
) -> DataFrame:
    """Per wallet, transfers with ``polled_at <= posted_at < cutoff``.

    ``transfers`` come from :func:`wallet_transfers`; ``wallets`` carry
    member_id, product_id and polled_at.  Only wallets with a counted
    transfer get a row.

    Where the wallets cannot be broadcast, transfers are summed by hour before
    they meet their wallet.  Only those of the poll's own hour are joined row
    by row, so a wallet with very many transfers does not fill one task.
    """
    w = wallets.select(*WALLET_KEYS, "polled_at")
    transfers = transfers.filter(F.col("posted_at") < ntz(cutoff)).select(*WALLET_KEYS, "posted_at", "direction", "amount")
    since_poll = F.col("posted_at") >= F.col("polled_at")
    if sizes.wallets_fit:
        return transfer_sums(transfers.join(F.broadcast(w), WALLET_KEYS).filter(since_poll))
    hour = F.date_trunc("hour", "posted_at").cast(TS)
    by_hour = transfers.groupBy(*WALLET_KEYS, hour.alias("_hour"), "direction").agg(F.sum("amount").alias("amount"))
    polled_hour = F.date_trunc("hour", "polled_at").cast(TS)
    later = by_hour.join(w, WALLET_KEYS).filter(F.col("_hour") > polled_hour)
    same_hour = transfers.withColumn("_hour", hour).join(w.withColumn("_hour", polled_hour), [*WALLET_KEYS, "_hour"]).filter(since_poll)
    columns = [*WALLET_KEYS, "direction", "amount"]
    return transfer_sums(later.select(*columns).unionByName(same_hour.select(*columns)))


def paid_in(bets: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Bet rows paid in [start, end), copies included."""
    if start is not None:
        bets = bets.filter(F.col("paid_at") >= ntz(start))
    return bets if end is None else bets.filter(F.col("paid_at") < ntz(end))


def settled_bets(bets: DataFrame, start: dt.datetime | None, end: dt.datetime | None) -> DataFrame:
    """Bets paid in [start, end), each bet id once."""
    return drop_copies(paid_in(bets, start, end), "bet_id")


def members_by_name(members: DataFrame) -> DataFrame:
    return members.select(F.col("member_name").alias("_name"), "member_id")


def attribute_bets(
    bets: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    wallets: DataFrame,
    sizes: SideSizes = NO_HINTS,
) -> DataFrame:
    """Each bet with its member (exact name match), wallet product and wallet poll instant.

    ``bets`` should already be windowed and free of copies
    (:func:`settled_bets`).  Unresolved parts are null.
    """
    names = sizes.members(members_by_name(members))
    w = sizes.wallets(wallets.select(*WALLET_KEYS, "polled_at"))
    d = catalog.resolve_games(bets)
    d = d.join(names, F.col("player_name") == F.col("_name"), "left").drop("_name")
    d = d.join(w, WALLET_KEYS, "left")
    return d.select(
        "bet_id", "member_id", "product_id", "game_type", "polled_at",
        "bet_at", "paid_at", "stake", "net",
    )


def wallets_by_name(wallets: DataFrame, members: DataFrame) -> DataFrame:
    """Wallets keyed by member name, so bets reach their wallet through one join."""
    return wallets.select(*WALLET_KEYS, "polled_at").join(
        members.select("member_id", F.col("member_name").alias("_name")), "member_id"
    )


def bets_on_wallets(
    bets: DataFrame, members: DataFrame, catalog: Catalog, wallets: DataFrame, sizes: SideSizes = NO_HINTS
) -> DataFrame:
    """Windowed bets, each bet id once, joined to the wallet they land in (inner).

    When the wallet side may be broadcast the bets are never shuffled for
    the join.  Otherwise it is a shuffle join on (player, product), and pairs
    with very many bets are salted (see :func:`_salted_wallet_join`).
    """
    named = wallets_by_name(wallets, members)
    d = catalog.resolve_games(bets).filter(F.col("product_id").isNotNull() & F.col("player_name").isNotNull())
    d = d.select("bet_id", "player_name", "product_id", "game_type", "bet_at", "paid_at", "stake", "net")
    if sizes.wallets_fit:
        joined = drop_copies(d, "bet_id").join(
            F.broadcast(named.withColumnRenamed("product_id", "_w_product")),
            (F.col("player_name") == F.col("_name")) & (F.col("product_id") == F.col("_w_product")),
        ).drop("product_id").withColumnRenamed("_w_product", "product_id")
    else:
        joined = _salted_wallet_join(d, named, catalog.rules)
    out = ["member_id", "product_id", "polled_at", "bet_id", "game_type", "bet_at", "paid_at", "stake", "net"]
    return joined.select(*out)


def _salted_wallet_join(bets: DataFrame, named: DataFrame, rules: WalletRules) -> DataFrame:
    """Shuffle join of bets to wallets that spreads hot (player, product) pairs.

    Pairs in a key group with more than ``rules.hot_key_rows`` bets (see
    :func:`crowded_groups`) get their bets spread over ``rules.salt_buckets``
    salts by a hash of the bet id, and their single wallet row is repeated once
    per salt.  Other pairs keep salt 0, so the wallet side grows only by the hot
    groups.  Copies of a bet share its pair and salt, so they are removed where
    the bets meet their wallet, after a single shuffle.
    """
    keys = ["player_name", "product_id"]
    named = named.withColumnRenamed("_name", "player_name")
    groups = crowded_groups(bets, keys, rules.hot_key_rows)
    if not groups:
        return drop_copies(bets.repartition(*keys), "bet_id").join(named, keys)
    hot = key_group(keys).isin(groups)
    buckets = rules.salt_buckets
    salt = F.when(hot, F.pmod(F.xxhash64("bet_id"), F.lit(buckets))).otherwise(F.lit(0)).cast("long")
    salted_bets = drop_copies(bets.withColumn("_salt", salt).repartition(*keys, "_salt"), "bet_id")
    every, none = F.sequence(F.lit(0), F.lit(buckets - 1)), F.array(F.lit(0))
    salted_wallets = named.withColumn(
        "_salt", F.explode(F.when(hot, every).otherwise(none).cast("array<long>"))
    )
    return salted_bets.join(salted_wallets, [*keys, "_salt"]).drop("_salt")


def bet_deltas(attributed: DataFrame) -> DataFrame:
    """Per wallet: in-flight bets add net + stake, later bets add net, earlier ones nothing.

    In flight means ``bet_at <= polled_at <= paid_at``; later means
    ``bet_at > polled_at``.  Only wallets with such a bet get a row.
    """
    in_flight = (F.col("bet_at") <= F.col("polled_at")) & (F.col("polled_at") <= F.col("paid_at"))
    later = F.col("bet_at") > F.col("polled_at")
    return (
        attributed.filter(F.col("polled_at").isNotNull() & (in_flight | later))
        .groupBy(*WALLET_KEYS)
        .agg(
            money_sum(F.when(in_flight, F.col("net") + F.col("stake"))).alias("in_flight"),
            money_sum(F.when(later, F.col("net"))).alias("later"),
        )
        .withColumn("game_delta", money(F.col("in_flight") + F.col("later")))
    )


def summary_deltas(summary: DataFrame, catalog: Catalog, day: dt.date) -> DataFrame:
    """Per wallet, ``-sum(house_revenue)`` over one business day; unresolved game types left out."""
    rows = summary.filter(F.col("business_date") == F.lit(day)).select(
        "member_id", "game_type", "house_revenue"
    )
    return (
        catalog.resolve_games(rows)
        .filter(F.col("product_id").isNotNull())
        .groupBy(*WALLET_KEYS)
        .agg(money_sum(-F.col("house_revenue")).alias("game_delta"))
    )


def void_bet_refunds(
    provider_bets: DataFrame,
    members: DataFrame,
    wallets: DataFrame,
    refund_product: int,
    offset_hours: int,
    sizes: SideSizes = NO_HINTS,
) -> DataFrame:
    """Stakes of settled zero-net provider tickets in flight at the wallet's poll.

    The main feed omits zero-net tickets of the refund product, so their
    stakes, already gone when the balance was polled, never come back
    through the bets.  Ticket times are shifted to local time; tickets match
    members on the lower-cased provider name; a ticket counts when
    ``bet_at <= polled_at < paid_at``.  Returns member_id, product_id,
    refund and tickets.
    """
    tickets = provider_bets.filter(F.col("is_settled") & (F.col("net") == 0)).select(
        F.lower("player_name").alias("_name"),
        shift_hours("bet_at", offset_hours).alias("bet_at"),
        shift_hours("paid_at", offset_hours).alias("paid_at"),
        "stake",
    )
    names = sizes.members(members_by_name(members))
    refund_wallets = wallets.filter(F.col("product_id") == refund_product).select(
        *WALLET_KEYS, "polled_at"
    )
    w = sizes.wallets(refund_wallets)
    return (
        tickets.join(names, "_name")
        .join(w, "member_id")
        .filter((F.col("bet_at") <= F.col("polled_at")) & (F.col("polled_at") < F.col("paid_at")))
        .groupBy(*WALLET_KEYS)
        .agg(money_sum("stake").alias("refund"), F.count(F.lit(1)).alias("tickets"))
    )
