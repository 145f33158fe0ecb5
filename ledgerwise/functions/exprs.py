"""Column expressions for money, time and ledger text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerwise.schemas import MONEY, TS

# Ledger text of the two transfer directions between the central ("main")
# wallet and a local wallet: 'main to <key>' and '<key> to main'.
INTO_PREFIX = "main to "
OUT_SUFFIX = " to main"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: str | Column) -> Column:
    """Cast back to decimal(18,2); Spark widens decimals in sums."""
    return col(c).cast(MONEY)


def money_sum(c: str | Column) -> Column:
    """Exact sum that is 0 rather than null for an empty or all-null group."""
    return money(F.coalesce(F.sum(c), F.lit(0)))


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, independent of the session time zone."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(str(value)).cast(TS)


def day_start(day: str | Column) -> Column:
    """Midnight that opens a date column or literal."""
    return col(day).cast(TS)


def end_of_day(day: str | Column) -> Column:
    """23:59:59 of a business date: the instant a daily snapshot stands for."""
    return F.timestamp_add("SECOND", F.lit(86399), day_start(day))


def shift_hours(c: str | Column, hours: int) -> Column:
    return F.timestamp_add("HOUR", F.lit(hours), col(c))


def micros_between(a: str | Column, b: str | Column) -> Column:
    """Signed microseconds from ``a`` to ``b``."""
    return F.timestamp_diff("MICROSECOND", col(a), col(b))


def transfer_into_key(entry_type: str | Column = "entry_type") -> Column:
    """Wallet key of an exact 'main to <key>' entry, else null.

    Matching is case-sensitive and untrimmed: ' main to x' or 'Main to x'
    are not transfers.
    """
    c = col(entry_type)
    n = len(INTO_PREFIX)
    return F.when(
        c.startswith(INTO_PREFIX) & (F.length(c) > n),
        F.substring(c, F.lit(n + 1), F.length(c) - n),
    )


def transfer_out_key(entry_type: str | Column = "entry_type") -> Column:
    """Wallet key of an exact '<key> to main' entry, else null."""
    c = col(entry_type)
    n = len(OUT_SUFFIX)
    return F.when(
        c.endswith(OUT_SUFFIX) & (F.length(c) > n),
        F.substring(c, F.lit(1), F.length(c) - n),
    )
