"""Preparation of the one-off local wallet poll.

The raw poll is dirty: exact repeated rows, repeated poll ids with a later
``updated_at`` and another balance, and wallets polled twice.  These
operators pick one row per poll id, apply hand-kept corrections, keep one
poll per wallet, and add zero wallets for members who have none.
All choices are made with ``min(struct(order..., row...))`` aggregations,
which combine map-side, so a repeated key never piles up in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import money, ntz
from ledgerwise.functions.frames import row_count_at_most

POLL_COLUMNS = ["poll_id", "member_id", "product_id", "polled_at", "updated_at", "balance"]


def filter_polled_between(polls: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Polls with ``polled_at`` in the inclusive range [first, last]."""
    return polls.filter(F.col("polled_at").between(ntz(first), ntz(last)))


def dedup_by_key(polls: DataFrame) -> DataFrame:
    """One row per poll id: earliest ``updated_at`` (null last), then lowest balance."""
    order = F.struct(
        F.col("updated_at").isNull().alias("k0"),
        F.col("updated_at").alias("k1"),
        F.col("balance").alias("k2"),
        *[F.col(c).alias(c) for c in POLL_COLUMNS if c != "poll_id"],
    )
    return (
        polls.groupBy("poll_id")
        .agg(F.min(order).alias("_best"))
        .select("poll_id", *[F.col(f"_best.{c}").alias(c) for c in POLL_COLUMNS if c != "poll_id"])
    )


def correction_effects(corrections: DataFrame) -> DataFrame:
    """Net effect of the corrections of each wallet, applied in ``correction_id`` order.

    'set' replaces the balance and 'add' adds to it; other modes do nothing.
    The result of a sequence is: the last 'set' amount plus the 'add'
    amounts after it, or, without a 'set', the balance plus all 'add'
    amounts.  Returns member_id, product_id, last_set_id, set_amount,
    add_after_set, add_total and applied (number of corrections).
    """
    valid = corrections.filter(F.col("mode").isin("set", "add"))
    is_set = F.col("mode") == "set"
    per_wallet = valid.groupBy("member_id", "product_id").agg(
        F.max(F.when(is_set, F.col("correction_id"))).alias("last_set_id"),
        F.max_by(F.when(is_set, F.col("amount")), F.when(is_set, F.col("correction_id"))).alias(
            "set_amount"
        ),
        F.count(F.lit(1)).alias("applied"),
    )
    adds = (
        valid.filter(F.col("mode") == "add")
        .join(per_wallet.select("member_id", "product_id", "last_set_id"), ["member_id", "product_id"])
        .groupBy("member_id", "product_id")
        .agg(
            F.sum("amount").alias("add_total"),
            F.sum(
                F.when(
                    F.col("last_set_id").isNull() | (F.col("correction_id") > F.col("last_set_id")),
                    F.col("amount"),
                )
            ).alias("add_after_set"),
        )
    )
    return per_wallet.join(adds, ["member_id", "product_id"], "left")


def balance_corrections(wallets: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to every row of each corrected wallet.

    Adds ``corrections_applied`` (0 when none); unmatched corrections do nothing.
    """
    effects = correction_effects(corrections)
    d = wallets.join(effects, ["member_id", "product_id"], "left")
    zero = F.lit(0)
    corrected = F.when(
        F.col("last_set_id").isNotNull(),
        F.col("set_amount") + F.coalesce(F.col("add_after_set"), zero),
    ).otherwise(F.col("balance") + F.coalesce(F.col("add_total"), zero))
    return d.withColumn("balance", money(corrected)).withColumn(
        "corrections_applied", F.coalesce(F.col("applied"), zero).cast("int")
    ).drop("last_set_id", "set_amount", "applied", "add_total", "add_after_set")


def marked_polls(
    polls: DataFrame,
    corrections: DataFrame,
    first: dt.datetime,
    last: dt.datetime,
) -> DataFrame:
    """The poll extract in one frame, with ``status`` 'clean' or 'quarantine' per poll."""
    deduped = dedup_by_key(filter_polled_between(polls, first, last))
    corrected = balance_corrections(deduped, corrections).select(*POLL_COLUMNS)
    order = F.struct(F.col("polled_at").alias("k0"), F.col("poll_id").alias("k1"))
    chosen = corrected.groupBy("member_id", "product_id").agg(F.min(order).k1.alias("_kept_id"))
    return (
        corrected.join(chosen, ["member_id", "product_id"])
        .withColumn(
            "status",
            F.when(F.col("poll_id") == F.col("_kept_id"), F.lit("clean")).otherwise(F.lit("quarantine")),
        )
        .select(*POLL_COLUMNS, "status")
    )


def clean_polls(
    polls: DataFrame, corrections: DataFrame, first: dt.datetime, last: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """The poll extract split into (clean wallets, quarantined polls of repeated wallets)."""
    marked = marked_polls(polls, corrections, first, last)
    return (
        marked.filter(F.col("status") == "clean").drop("status"),
        marked.filter(F.col("status") == "quarantine").drop("status"),
    )


def first_polls(polls: DataFrame, since: dt.datetime, until: dt.datetime) -> DataFrame:
    """Each wallet's first poll in [since, until), one row per poll id, without corrections."""
    found = dedup_by_key(polls.filter((F.col("polled_at") >= ntz(since)) & (F.col("polled_at") < ntz(until))))
    first = F.min(F.struct("polled_at", "poll_id", "balance")).alias("first")
    return found.groupBy("member_id", "product_id").agg(first).select(
        "member_id", "product_id", "first.polled_at", "first.balance"
    )


def repeated_wallet_polls(polls: DataFrame, first: dt.datetime, last: dt.datetime) -> DataFrame:
    """Wallets that still hold several poll ids after removing repeated poll ids."""
    deduped = dedup_by_key(filter_polled_between(polls, first, last))
    return (
        deduped.groupBy("member_id", "product_id")
        .agg(
            F.count("poll_id").alias("poll_count"),
            F.min("polled_at").alias("first_polled_at"),
            F.max("polled_at").alias("last_polled_at"),
            F.min("balance").alias("min_balance"),
            F.max("balance").alias("max_balance"),
        )
        .filter(F.col("poll_count") > 1)
    )


def members_without_wallets(newcomers: DataFrame, wallets: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """Newcomers (member ids) who hold no wallet.

    Newcomers of a window are few next to all wallets, so when their count is
    within ``max_rows`` they are broadcast and the wallets are only scanned
    (a semi join), never shuffled; otherwise a plain anti join runs.
    """
    if not row_count_at_most(newcomers, max_rows):
        return newcomers.join(wallets.select("member_id"), "member_id", "left_anti")
    small = F.broadcast(newcomers)
    holding = wallets.select("member_id").join(small, "member_id", "left_semi").distinct()
    return newcomers.join(holding, "member_id", "left_anti")


def seed_new_wallets(
    wallets: DataFrame,
    members: DataFrame,
    owning_products,
    start: dt.datetime,
    end: dt.datetime,
    max_broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Zero wallets for members registered in [start, end) who have no wallet at all.

    ``owning_products`` is an array column of wallet-owning product ids.
    Returns member_id, product_id, polled_at (= start) and balance 0.
    """
    newcomers = members.filter(
        (F.col("registered_at") >= ntz(start)) & (F.col("registered_at") < ntz(end))
    ).select("member_id")
    lacking = members_without_wallets(newcomers, wallets, max_broadcast_rows)
    return lacking.select(
        "member_id",
        F.explode(owning_products).alias("product_id"),
        ntz(start).alias("polled_at"),
        money(F.lit(0)).alias("balance"),
    )


def fill_missing_wallets(wallets: DataFrame, owning_products) -> DataFrame:
    """Zero wallets on every wallet-owning product a member with some wallets lacks.

    Each new row is dated at the member's earliest poll.  Returns only the
    new rows (member_id, product_id, polled_at, balance).
    """
    firsts = wallets.groupBy("member_id").agg(F.min("polled_at").alias("polled_at"))
    wanted = firsts.select(
        "member_id", F.explode(owning_products).alias("product_id"), "polled_at"
    )
    return wanted.join(
        wallets.select("member_id", "product_id"), ["member_id", "product_id"], "left_anti"
    ).withColumn("balance", money(F.lit(0)))
