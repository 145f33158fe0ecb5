"""Audits of the ledger, the bet feed and the snapshots.

They cover every member at once.  Ordered per-member scans use the
chunked helpers of :mod:`ledgerwise.functions.windows`, so a member with a
huge history is spread over many tasks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.exprs import money, money_sum, ntz, shift_hours
from ledgerwise.functions.frames import NO_HINTS, SideSizes, crowded_groups, drop_copies, require_empty
from ledgerwise.functions.windows import adaptive_chunk_frames, previous_values, running_sums, scan_frame
from ledgerwise.operators.activity import WALLET_KEYS, members_by_name, settled_bets
from ledgerwise.operators.catalog import Catalog
from ledgerwise.schemas import MONEY

LEDGER_ORDER = ["posted_at", "entry_id"]


def ledger_with_previous(ledger: DataFrame, rules: WalletRules = DEFAULT_RULES) -> DataFrame:
    """Each entry (once) with the member's previous entry id and balance_after.

    Entries are ordered per member by posted_at, then entry_id.
    """
    raw = ledger.select("entry_id", "member_id", "posted_at", "amount", "balance_before", "balance_after")
    values = ["entry_id", "balance_after"]
    if not crowded_groups(raw, ["member_id"], rules.max_chunk_rows):
        # One shuffle serves to remove copies and to line up every member's entries.
        return previous_values(raw.repartition("member_id").distinct(), ["member_id"], LEDGER_ORDER, None, values)
    # Hot hours are counted on the raw rows, which need no copy removal.
    summary, rows = _chunked([raw, drop_copies(raw, "entry_id")], ["member_id"], "posted_at", rules)
    return previous_values(
        rows, ["member_id"], LEDGER_ORDER, F.col(_CHUNK_COL), values, summary_rows=summary,
    ).drop(_CHUNK_COL)


_CHUNK_COL = "_adaptive_chunk"


def _chunked(frames, keys, ts, rules: WalletRules):
    return adaptive_chunk_frames(
        frames, keys, ts, _CHUNK_COL, rules.scan_chunk, rules.scan_fine_chunk,
        rules.max_chunk_rows, rules.max_broadcast_rows,
    )


def ledger_gaps(ledger: DataFrame, rules: WalletRules = DEFAULT_RULES) -> DataFrame:
    """Entries whose balance_before does not continue the previous entry's balance_after.

    A member's first entry is never flagged; amounts compare as exact decimals.
    """
    return (
        ledger_with_previous(ledger, rules)
        .filter(
            F.col("prev_entry_id").isNotNull()
            & (F.col("balance_before") != F.col("prev_balance_after"))
        )
        .select("entry_id", "member_id", "posted_at", "balance_before", "prev_entry_id", "prev_balance_after")
    )


def ledger_running_total(ledger: DataFrame, rules: WalletRules = DEFAULT_RULES) -> DataFrame:
    """Each entry (once) with the member's running sum of amount in time order."""
    raw = ledger.select("entry_id", "member_id", "posted_at", "amount")
    rows, chunk = scan_frame(drop_copies(raw, "entry_id"), ["member_id"], "posted_at", _CHUNK_COL, rules, raw)
    return running_sums(
        rows, ["member_id"], LEDGER_ORDER, chunk, {"running_amount": "amount"}, cast_to=MONEY,
    ).drop(_CHUNK_COL)


def newly_negative_wallets(
    snapshot: DataFrame, exclude: Sequence[int] = (), k: int | None = None
) -> DataFrame:
    """Wallets that opened at or above zero and closed below it, worst first."""
    rows = snapshot.filter((F.col("opening") >= 0) & (F.col("closing") < 0))
    if exclude:
        rows = rows.filter(~F.col("product_id").isin(*exclude))
    rows = rows.select(*WALLET_KEYS, "opening", "delta", "closing").orderBy(
        "closing", *WALLET_KEYS
    )
    return rows.limit(k) if k is not None else rows


def negative_active_wallets(
    snapshot: DataFrame, exclude: Sequence[int] = (), k: int = 100
) -> DataFrame:
    """The ``k`` most negative wallets among those that changed during the day."""
    rows = snapshot.filter((F.col("delta") != 0) & (F.col("closing") < 0))
    if exclude:
        rows = rows.filter(~F.col("product_id").isin(*exclude))
    return (
        rows.select(*WALLET_KEYS, "opening", "delta", "closing")
        .orderBy("closing", *WALLET_KEYS)
        .limit(k)
    )


def wallet_events(
    wallets: DataFrame, wallet_bets: DataFrame, transfers: DataFrame, until: dt.datetime, sizes: SideSizes = NO_HINTS
) -> DataFrame:
    """Payouts and transfers that change each wallet from its poll up to ``until``.

    ``wallets`` carry member_id, product_id and polled_at; ``wallet_bets`` are
    copy-free bets joined to their wallet (they carry polled_at); ``transfers``
    are resolved, remapped transfers.  A bet counts at payout with ``net``,
    plus its ``stake`` if it was placed by the poll; a transfer counts ``-amount``.
    """
    end = ntz(until)
    bets = wallet_bets.filter(
        (F.col("paid_at") >= F.col("polled_at")) & (F.col("paid_at") < end)
    ).select(
        *WALLET_KEYS,
        F.col("paid_at").alias("event_at"),
        F.lit("bet").alias("source"),
        F.col("bet_id").alias("source_id"),
        money(
            F.col("net") + F.when(F.col("bet_at") <= F.col("polled_at"), F.col("stake")).otherwise(0)
        ).alias("change"),
    )
    w = sizes.wallets(wallets.select(*WALLET_KEYS, "polled_at"))
    moves = (
        transfers.filter(F.col("posted_at") < end)
        .join(w, WALLET_KEYS)
        .filter(F.col("posted_at") >= F.col("polled_at"))
        .select(
            *WALLET_KEYS,
            F.col("posted_at").alias("event_at"),
            F.lit("transfer").alias("source"),
            F.col("entry_id").alias("source_id"),
            money(-F.col("amount")).alias("change"),
        )
    )
    return bets.unionByName(moves)


def wallet_statement(
    wallets: DataFrame,
    wallet_bets: DataFrame,
    transfers: DataFrame,
    until: dt.datetime,
    sizes: SideSizes = NO_HINTS,
    rules: WalletRules = DEFAULT_RULES,
) -> DataFrame:
    """A time-ordered statement per wallet from its poll up to ``until``.

    ``wallets`` carry member_id, product_id, polled_at and balance; the events
    are those of :func:`wallet_events`, ordered by time, then source ('bet'
    before 'transfer'), then id.
    """
    order = ["event_at", "source", "source_id"]
    events = wallet_events(wallets, wallet_bets, transfers, until, sizes)
    events, chunk = scan_frame(events, WALLET_KEYS, "event_at", _CHUNK_COL, rules)
    is_bet = F.col("source") == "bet"
    events = running_sums(
        events, WALLET_KEYS, order, chunk,
        {
            "_running_bet": F.when(is_bet, F.col("change")).otherwise(0),
            "_running_transfer": F.when(~is_bet, F.col("change")).otherwise(0),
            "running_total": "change",
        },
        cast_to=MONEY,
    ).withColumn(
        "running_source", F.when(is_bet, F.col("_running_bet")).otherwise(F.col("_running_transfer"))
    ).drop(_CHUNK_COL)
    opening = sizes.wallets(wallets.select(*WALLET_KEYS, "balance"))
    return events.join(opening, WALLET_KEYS).select(
        *WALLET_KEYS, "event_at", "source", "source_id", "change", "running_source",
        "running_total", money(F.col("balance") + F.col("running_total")).alias("balance"),
    )


def duplicate_payouts(
    bets: DataFrame, members: DataFrame, start: dt.datetime, end: dt.datetime,
    sizes: SideSizes = NO_HINTS,
) -> DataFrame:
    """Payout instants at which one member got more than one bet on one game type."""
    names = sizes.members(members_by_name(members))
    instant = ["player_name", "game_type", "paid_at"]
    named = bets.select("bet_id", *instant, "net").filter(F.col("player_name").isNotNull())
    # Copies of a bet share its instant, so one shuffle serves to remove them and to count.
    paid = settled_bets(named.repartition(*instant), start, end)
    # A name maps to its member through a lookup, so grouping by name first gives
    # the same groups; only the repeated instants then meet the members table.
    repeated = (
        paid.groupBy(*instant)
        .agg(F.count("bet_id").alias("bet_count"), F.sum("net").alias("total_net"))
        .filter(F.col("bet_count") > 1)
    )
    return repeated.join(names, F.col("player_name") == F.col("_name")).select(
        "member_id", "game_type", "paid_at", "bet_count", money("total_net").alias("total_net")
    )


def busiest_member(bets: DataFrame, members: DataFrame, sizes: SideSizes = NO_HINTS) -> DataFrame:
    """One row: the member holding the most distinct bets (ties: lowest member_id)."""
    names = sizes.members(members_by_name(members))
    per_name = (
        drop_copies(bets.select("bet_id", "player_name"), "bet_id")
        .filter(F.col("player_name").isNotNull())
        .groupBy("player_name")
        .agg(F.count(F.lit(1)).alias("bets"))
    )
    per_member = (
        per_name.join(names, F.col("player_name") == F.col("_name"))
        .groupBy("member_id")
        .agg(F.sum("bets").alias("bets"))
    )
    return per_member.orderBy(F.col("bets").desc(), F.col("member_id").asc()).limit(1).select("member_id")


def bet_audit_extract(
    bets: DataFrame,
    members: DataFrame,
    member: DataFrame,
    game_types: Sequence[str],
    start: dt.datetime,
    end: dt.datetime,
    offset_hours: int,
) -> DataFrame:
    """Bets of the chosen member(s) in provider time, with their total net on every row.

    ``member`` is a small frame of member ids (for example from
    :func:`busiest_member`); it and the per-member totals are bounded by its
    row count and broadcast.
    """
    chosen = F.broadcast(member.select("member_id"))
    names = members.select("member_id", F.col("member_name").alias("_name")).join(
        chosen, "member_id", "left_semi"
    )
    rows = settled_bets(bets.filter(F.col("game_type").isin(*game_types)), start, end).join(
        F.broadcast(names), F.col("player_name") == F.col("_name")
    )
    rows = rows.select(
        "bet_id", "member_id", "game_type",
        shift_hours("bet_at", -offset_hours).alias("bet_at"),
        shift_hours("paid_at", -offset_hours).alias("paid_at"),
        "stake", "net",
    )
    totals = rows.groupBy("member_id").agg(money_sum("net").alias("total_net"))
    return rows.join(F.broadcast(totals), "member_id").select(
        "bet_id", "member_id", "game_type", "bet_at", "paid_at", "stake", "net", "total_net"
    )


def orphan_activity(
    bets: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    transfers: DataFrame,
    wallets: DataFrame,
    sizes: SideSizes = NO_HINTS,
) -> DataFrame:
    """Resolved bets and transfers whose (member, product) has no wallet.

    ``bets`` are windowed and copy-free; ``transfers`` are resolved and
    remapped.  Per wallet key and source: row_count and total_change
    (bets: net; transfers: -amount).
    """
    names = sizes.members(members_by_name(members))
    per_name = (
        catalog.resolve_games(bets)
        .filter(F.col("product_id").isNotNull() & F.col("player_name").isNotNull())
        .groupBy("player_name", "product_id")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("net").alias("change"))
    )
    bet_rows = per_name.join(names, F.col("player_name") == F.col("_name")).select(
        *WALLET_KEYS, F.lit("bet").alias("source"), "row_count", "change"
    )
    moves = (
        transfers.groupBy(*WALLET_KEYS)
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(-F.col("amount")).alias("change"))
        .select(*WALLET_KEYS, F.lit("transfer").alias("source"), "row_count", "change")
    )
    keys = wallets.select(*WALLET_KEYS)
    return (
        bet_rows.unionByName(moves)
        .join(keys, WALLET_KEYS, "left_anti")
        .groupBy(*WALLET_KEYS, "source")
        .agg(F.sum("row_count").alias("row_count"), money_sum("change").alias("total_change"))
    )


def unresolved_activity(
    bets: DataFrame,
    ledger: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    sizes: SideSizes = NO_HINTS,
    strict: bool = False,
) -> DataFrame:
    """Bets and transfer-like ledger entries whose member or product does not resolve.

    ``bets`` are windowed and copy-free.  Ledger entries count when their
    type contains 'main to' or ' to main'; they resolve only as an exact
    'main to <key>' / '<key> to main' with a catalog key.  One row per
    source, raw label and reason ('member' checked before 'product'), with
    the row count and the summed amount.  ``strict`` fails on any row.
    """
    from ledgerwise.functions.exprs import transfer_into_key, transfer_out_key

    names = sizes.members(members_by_name(members))
    per_label = bets.groupBy("player_name", "game_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.sum("net").alias("amount")
    )
    bet_rows = (
        catalog.resolve_games(per_label)
        .join(names, F.col("player_name") == F.col("_name"), "left")
        .select(
            F.lit("bet").alias("source"),
            F.col("game_type").alias("label"),
            F.when(F.col("member_id").isNull(), F.lit("member"))
            .when(F.col("product_id").isNull(), F.lit("product"))
            .alias("reason"),
            "row_count",
            "amount",
        )
    )
    et = F.col("entry_type")
    entries = drop_copies(
        ledger.filter(et.contains("main to") | et.contains(" to main")).select(
            "entry_id", "member_id", "entry_type", "amount"
        ),
        "entry_id",
    ).withColumn("_key", F.coalesce(transfer_into_key("entry_type"), transfer_out_key("entry_type")))
    entries = catalog.resolve_keys(entries, "_key")
    entry_rows = entries.select(
        F.lit("transfer").alias("source"),
        F.col("entry_type").alias("label"),
        F.when(F.col("member_id").isNull(), F.lit("member"))
        .when(F.col("product_id").isNull(), F.lit("product"))
        .alias("reason"),
        F.lit(1).cast("long").alias("row_count"),
        "amount",
    )
    out = (
        bet_rows.unionByName(entry_rows)
        .filter(F.col("reason").isNotNull())
        .groupBy("source", "label", "reason")
        .agg(F.sum("row_count").alias("row_count"), money_sum("amount").alias("total_amount"))
    )
    if strict:
        require_empty(out, "unresolved bets or transfers")
    return out


def closing_differences(rolled: DataFrame, direct: DataFrame) -> DataFrame:
    """Wallets whose closings differ between two snapshots of the same day, or that one lacks."""
    a = rolled.select(*WALLET_KEYS, F.col("closing").alias("closing_rolled"), F.lit(True).alias("_a"))
    b = direct.select(*WALLET_KEYS, F.col("closing").alias("closing_direct"), F.lit(True).alias("_b"))
    both = a.join(b, WALLET_KEYS, "full")
    differ = (
        F.col("_a").isNull()
        | F.col("_b").isNull()
        | ~F.col("closing_rolled").eqNullSafe(F.col("closing_direct"))
    )
    return both.filter(differ).select(
        *WALLET_KEYS, "closing_rolled", "closing_direct",
        money(F.col("closing_rolled") - F.col("closing_direct")).alias("difference"),
    )
