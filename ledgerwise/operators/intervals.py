"""What happened between two marks of one key: between two withdrawals, or two polls of a wallet.

Both reviews put marks and money into one time-ordered stream per key, take
running sums and subtract those of the previous mark.  So each amount counts
for exactly one interval, and the work does not grow with marks times rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.exprs import money, ntz, shift_hours
from ledgerwise.functions.frames import drop_copies
from ledgerwise.functions.windows import previous_values, running_sums, scan_frame
from ledgerwise.operators.activity import WALLET_KEYS, members_by_name, wallet_transfers
from ledgerwise.operators.catalog import Catalog
from ledgerwise.operators.polls import dedup_by_key
from ledgerwise.operators.report import flow_kinds

# Place of a row among those of one instant: money that a mark at this instant includes, the mark, later money.
BEFORE, MARK, AFTER = 0, 1, 2


def sums_between_marks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Sequence[str],
    carried: Sequence[str],
    rules: WalletRules = DEFAULT_RULES,
) -> DataFrame:
    """One row per row with ``is_mark``, with ``sums`` over the rows since the key's previous mark.

    ``order`` starts with the time column and must tell marks of a key apart.  The
    columns ``carried`` of the previous mark are added with the prefix
    ``prev_``; they are null at the first mark, whose sums start with the
    key's first row.  Missing amounts count as 0.
    """
    name = "_interval_chunk"
    rows, chunk = scan_frame(rows, keys, order[0], name, rules)
    upto = {"upto_" + name: F.coalesce(name, F.lit(0)) for name in sums}
    marks = running_sums(rows, keys, order, chunk, upto).filter("is_mark")
    if chunk is not None:
        # Marks are few next to the money between them, and a scan in chunks reads them twice.
        marks = marks.checkpoint(eager=True)
    marks = previous_values(marks, keys, order, chunk, [*carried, *upto])
    since = {name: money(F.col("upto_" + name) - F.coalesce("prev_upto_" + name, F.lit(0))) for name in sums}
    return marks.withColumns(since).drop(name, *upto, *["prev_" + name for name in upto])


def withdrawal_review(
    ledger: DataFrame,
    bets: DataFrame,
    members: DataFrame,
    since: dt.datetime,
    until: dt.datetime,
    rules: WalletRules = DEFAULT_RULES,
) -> DataFrame:
    """Every withdrawal posted in [since, until) with the member's money since the previous one.

    The previous withdrawal may lie before ``since``.  Entries are ordered by
    time, then id.  A bet paid at the instant of a withdrawal belongs to the next one.
    """
    deposit, withdrawal, bonus = flow_kinds(rules)
    amount = F.col("amount")
    entries = drop_copies(
        ledger.filter((deposit | withdrawal | bonus) & (F.col("posted_at") < ntz(until)))
        .select("entry_id", "member_id", "posted_at", "entry_type", "amount"),
        "entry_id",
    ).select(
        "member_id", F.col("posted_at").alias("at"), F.lit(BEFORE).alias("place"), "entry_id",
        withdrawal.alias("is_mark"), "amount", F.when(deposit, amount).alias("deposit"), F.when(bonus, amount).alias("bonus"),
    )
    paid = drop_copies(
        bets.filter(F.col("player_name").isNotNull() & (F.col("paid_at") < ntz(until)))
        .select("bet_id", F.col("player_name").alias("_name"), "paid_at", "stake", "net"),
        "bet_id",
    )
    paid = paid.join(members_by_name(members), "_name").select(
        "member_id", F.col("paid_at").alias("at"), F.lit(AFTER).alias("place"), F.lit(False).alias("is_mark"),
        F.col("stake").alias("staked"), "net",
    )
    # Entries of one instant keep the order of their ids, whatever their kind; bets come after them.
    rows = entries.unionByName(paid, allowMissingColumns=True)
    found = sums_between_marks(
        rows, ["member_id"], ["at", "place", "entry_id"], ["deposit", "bonus", "staked", "net"], ["at"], rules
    )
    return found.filter(F.col("at") >= ntz(since)).select(
        "entry_id", "member_id", F.col("at").alias("posted_at"), "amount", F.col("prev_at").alias("previous_at"),
        "deposit", "bonus", "staked", "net",
    )


def _bet_money(stakes: DataFrame, back: str, amount: str, returned: int) -> DataFrame:
    """Two rows per bet: its stake leaves the wallet at ``bet_at``, ``back`` comes in at ``paid_at``."""
    leaves = F.struct(F.col("bet_at").alias("at"), F.lit(BEFORE).alias("place"), (-F.col("stake")).alias(amount))
    returns = F.struct(F.col("paid_at").alias("at"), F.lit(returned).alias("place"), F.expr(back).alias(amount))
    return stakes.select(*WALLET_KEYS, F.inline(F.array(leaves, returns)))


def poll_to_poll_proof(
    polls: DataFrame,
    ledger: DataFrame,
    bets: DataFrame,
    provider_bets: DataFrame,
    members: DataFrame,
    catalog: Catalog,
) -> DataFrame:
    """Each pair of neighbouring polls of a wallet, and what bets and transfers explain of the change.

    ``polls`` carry poll_id, member_id, product_id, polled_at and balance.  A
    stake leaves its wallet when the bet is placed and comes back, with the
    result, at the payout.  A poll includes stakes placed at its very instant, but not
    payouts and transfers of that instant.  Settled zero-net tickets of the refund
    product, which the bet feed omits, come from the provider and are included by a poll
    at the instant they are paid.
    """
    rules = catalog.rules
    marks = catalog.owned(polls).select(
        *WALLET_KEYS, F.col("polled_at").alias("at"), F.lit(MARK).alias("place"), "poll_id", "balance",
        F.lit(True).alias("is_mark"),
    ).checkpoint(eager=True)
    names = members_by_name(members)
    once = drop_copies(bets.filter(F.col("player_name").isNotNull()), "bet_id")
    on_wallets = catalog.resolve_games(once).join(names, F.col("player_name") == F.col("_name"))
    tickets = provider_bets.filter(F.col("is_settled") & (F.col("net") == 0)).select(
        F.lower("player_name").alias("_name"), F.lit(rules.refund_product).alias("product_id"), "stake",
        *[shift_hours(at, rules.provider_offset_hours).alias(at) for at in ("bet_at", "paid_at")],
    )
    moves = wallet_transfers(ledger, catalog).select(
        *WALLET_KEYS, F.col("posted_at").alias("at"), F.lit(AFTER).alias("place"), (-F.col("amount")).alias("transfer_change")
    )
    changes = (
        _bet_money(on_wallets, "stake + net", "game_change", AFTER)
        .unionByName(_bet_money(tickets.join(names, "_name"), "stake", "refund_change", BEFORE), allowMissingColumns=True)
        .unionByName(moves, allowMissingColumns=True)
    )
    # Money before the first or after the last poll of all wallets explains nothing.
    first, last = marks.agg(F.min("at"), F.max("at")).first()
    if first is not None:
        changes = changes.filter(F.col("at").between(ntz(first), ntz(last)))
    parts = ["game_change", "refund_change", "transfer_change"]
    found = sums_between_marks(
        marks.unionByName(changes.withColumn("is_mark", F.lit(False)), allowMissingColumns=True),
        WALLET_KEYS, ["at", "place", "poll_id"], parts, ["poll_id", "at", "balance"], rules,
    )
    explained = F.col("prev_balance") + sum(F.col(part) for part in parts)
    return found.filter(F.col("prev_poll_id").isNotNull()).select(
        *WALLET_KEYS, F.col("prev_poll_id").alias("from_poll_id"), F.col("poll_id").alias("to_poll_id"),
        F.col("prev_at").alias("from_at"), F.col("at").alias("to_at"),
        F.col("prev_balance").alias("from_balance"), F.col("balance").alias("to_balance"),
        *parts, money(F.col("balance") - explained).alias("unexplained"),
    )


def all_polls(extract: DataFrame, repolls: DataFrame) -> DataFrame:
    """The clean poll extract and all later polls, one row per poll id."""
    columns = ["poll_id", *WALLET_KEYS, "polled_at", "balance"]
    return extract.select(*columns).unionByName(dedup_by_key(repolls).select(*columns))
