"""DataFrame-level helpers: bounded broadcasts, copy removal and checks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class DataCheckError(ValueError):
    """Raised when input data breaks a rule a job depends on."""


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    A plain count reads no columns and sends one number per task, where a
    limit would send the rows themselves to one task.
    """
    return df.count() <= max_rows


@dataclass(frozen=True)
class SideSizes:
    """Whether member-sized and wallet-sized join sides may be broadcast.

    Measured once per job run from the tables themselves (see
    :meth:`measure`).  When a side is not known to be small it is left to a
    shuffle join, where adaptive execution may still broadcast it from
    runtime sizes or split skewed partitions.
    """

    members_fit: bool = False
    wallets_fit: bool = False

    def members(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.members_fit else df

    def wallets(self, df: DataFrame) -> DataFrame:
        return F.broadcast(df) if self.wallets_fit else df

    @classmethod
    def measure(cls, members: DataFrame, wallets: DataFrame | None, max_rows: int) -> SideSizes:
        wallets_fit = wallets is not None and row_count_at_most(wallets, max_rows)
        return cls(row_count_at_most(members, max_rows), wallets_fit)


NO_HINTS = SideSizes()

#: About as many rows as a task can sort twice over within its memory.
TASK_ROWS = 3_000_000


def dealt_by(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """Deal ``df`` by ``keys`` to as many tasks as the ``rows`` that it grows to need.

    Adaptive execution sizes tasks by what they read.  Where each row is then spread over many days,
    that is far less than what they have to hold.
    """
    return df.repartition(max(1, -(-rows // TASK_ROWS)), *keys)


#: Groups that keys are hashed to when their rows are counted.
KEY_GROUPS = 1 << 16


def key_group(keys: Sequence[str]) -> Column:
    """One of a fixed number of groups that the values of ``keys`` hash to, whatever their integer type."""
    return F.pmod(F.xxhash64(*[F.col(key).cast("string") for key in keys]), F.lit(KEY_GROUPS))


def crowded_groups(df: DataFrame, keys: Sequence[str], max_rows: int) -> list[int]:
    """Key groups with more than ``max_rows`` rows; a key with as many lies in one of them.

    Counting groups instead of keys shuffles a few numbers per task, however many keys there are.
    """
    counts = df.groupBy(key_group(keys).alias("group")).agg(F.count(F.lit(1)).alias("rows"))
    return [r.group for r in counts.filter(F.col("rows") > max_rows).select("group").collect()]


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` where rows sharing a key are exact copies.

    Because such rows are identical, a plain ``distinct`` over the
    projected columns gives one row per key; it runs as a hash aggregate
    that also combines copies map-side (``dropDuplicates`` on the key would
    fall back to a sort-based aggregate for string columns).  Project and
    filter first: fewer, narrower rows to hash, and filters on other
    columns do not pass through an aggregation.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column")
    return df.distinct()


def require_unique(df: DataFrame, keys: Sequence[str], message: str) -> None:
    """Fail when two rows of ``df`` share ``keys``."""
    dup = df.groupBy(*keys).count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise DataCheckError(f"{message}: {dup[0].asDict()}")


def require_empty(df: DataFrame, message: str) -> None:
    """Fail when ``df`` has any row (used by strict modes)."""
    first = df.limit(1).collect()
    if first:
        raise DataCheckError(f"{message}: {first[0].asDict()}")
