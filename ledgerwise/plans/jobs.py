"""Jobs that read the input tables, run a plan and write its result.

Every job writes its output once and hands back a fresh read of what it
wrote, which cuts the lineage: a lost executor later costs a re-read of
written files, not a re-run of the whole plan.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.frames import SideSizes, row_count_at_most
from ledgerwise.operators.audit import newly_negative_wallets
from ledgerwise.operators.catalog import Catalog
from ledgerwise.operators.polls import first_polls, marked_polls
from ledgerwise.operators.proofs import reanchored
from ledgerwise.operators.report import revenue_discrepancy_top
from ledgerwise.plans.wallets import (
    backfill_snapshots,
    bootstrap_snapshot,
    bring_to_cutoff,
    day_before,
    roll_forward_snapshot,
)
from ledgerwise.schemas import WALLET_POLLS
from ledgerwise.sources.activity import ActivityStore, StoredTables
from ledgerwise.sources.stores import (
    history_append,
    overwrite_day,
    read_history,
    read_snapshot,
    read_snapshots,
    write_snapshot,
)
from ledgerwise.sources.tables import Tables, load_tables
from ledgerwise.sources.workspace import fresh_dir, work_dir


def day_span(first: dt.date, last: dt.date | None = None) -> tuple[dt.datetime, dt.datetime]:
    """The midnights that open ``first`` and end ``last`` (by default the same day)."""
    opening, ending = (dt.datetime.combine(day, dt.time()) for day in (first, last or first))
    return opening, ending + dt.timedelta(days=1)


@dataclass(frozen=True)
class Period:
    """Dates of one reconciliation.

    ``poll_first``..``poll_last`` (inclusive) select the poll extract;
    bets paid from ``start`` count; ``cutoff`` is the exclusive midnight of
    the first snapshot, dated the day before it.
    """

    poll_first: dt.datetime
    poll_last: dt.datetime
    start: dt.datetime
    cutoff: dt.datetime

    @property
    def first_business_date(self) -> dt.date:
        return day_before(self.cutoff)

    def with_cutoff(self, cutoff: dt.datetime) -> Period:
        return Period(self.poll_first, self.poll_last, self.start, cutoff)


class WalletJobs:
    """The wallet jobs over one folder of input tables, writing under ``out_dir``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: WalletRules = DEFAULT_RULES,
        out_dir: str | None = None,
        activity: ActivityStore | None = None,
    ):
        """With ``activity`` ledger, bets and daily summary are read from that store, by date."""
        self.spark = spark
        self.tables: Tables = StoredTables(spark, folder, activity) if activity else load_tables(spark, folder)
        self.rules = rules
        work_dir(spark)  # makes sure checkpoints have a shared folder
        self.out = out_dir or fresh_dir(spark, "run")
        self._catalog: Catalog | None = None
        self._extracts: dict[tuple, DataFrame] = {}
        self._members_fit: bool | None = None

    @property
    def catalog(self) -> Catalog:
        if self._catalog is None:
            self._catalog = Catalog.build(self.tables.products, self.tables.game_map, self.rules)
        return self._catalog

    def sizes(self, wallets: DataFrame | None = None) -> SideSizes:
        """Broadcast decisions for this run: members measured once, ``wallets`` each time given."""
        bound = self.rules.max_broadcast_rows
        if self._members_fit is None:
            self._members_fit = row_count_at_most(self.tables.members, bound)
        wallets_fit = wallets is not None and row_count_at_most(wallets, bound)
        return SideSizes(self._members_fit, wallets_fit)

    @property
    def snapshot_store(self) -> str:
        return f"{self.out}/snapshots"

    @property
    def history_path(self) -> str:
        return f"{self.out}/report_history"

    @property
    def audit_store(self) -> str:
        return f"{self.out}/newly_negative"

    @property
    def reanchored_store(self) -> str:
        return f"{self.out}/reanchored"

    def poll_extract(self, first: dt.datetime, last: dt.datetime) -> DataFrame:
        """Write the clean poll table and the quarantine of repeated wallets; return the clean table.

        Both are partitions (``status`` clean or quarantine) of one table
        written in a single pass and overwritten on rerun, so a rerun gives
        the same tables.
        """
        key = (first, last)
        if key not in self._extracts:
            marked = marked_polls(self.tables.wallet_polls, self.tables.corrections, first, last)
            marked.write.mode("overwrite").partitionBy("status").parquet(self._polls_path(first, last))
            self._extracts[key] = self._read_polls(first, last, "clean")
        return self._extracts[key]

    def quarantine(self, first: dt.datetime, last: dt.datetime) -> DataFrame:
        """Polls of repeated wallets set aside by :meth:`poll_extract`."""
        self.poll_extract(first, last)
        return self._read_polls(first, last, "quarantine")

    def _polls_path(self, first: dt.datetime, last: dt.datetime) -> str:
        return f"{self.out}/polls/{first:%Y%m%d%H%M%S}-{last:%Y%m%d%H%M%S}"

    def _read_polls(self, first: dt.datetime, last: dt.datetime, status: str) -> DataFrame:
        schema = T.StructType([*WALLET_POLLS.fields, T.StructField("status", T.StringType())])
        return (
            self.spark.read.schema(schema)
            .parquet(self._polls_path(first, last))
            .filter(F.col("status") == status)
            .select(*WALLET_POLLS.fieldNames())
        )

    def bootstrap(self, period: Period, store: str | None = None) -> DataFrame:
        """Write the first snapshot (its day is replaced on rerun) and return it."""
        store = store or self.snapshot_store
        clean = self.poll_extract(period.poll_first, period.poll_last)
        snap = bootstrap_snapshot(
            self.tables, self.catalog, clean, period.start, period.cutoff, self.rules,
            sizes=None,
        )
        write_snapshot(snap, store)
        return read_snapshot(self.spark, store, period.first_business_date)

    def roll_forward(self, day: dt.date, store: str | None = None) -> DataFrame:
        """Write the snapshot of ``day`` from the stored snapshot of the day before."""
        store = store or self.snapshot_store
        previous = read_snapshot(self.spark, store, day - dt.timedelta(days=1))
        snap = roll_forward_snapshot(previous, self.tables, self.catalog, day, self.rules)
        # The plan reads only the previous day's partition, never the one it replaces.
        write_snapshot(snap, store, stage=False)
        return read_snapshot(self.spark, store, day)

    def backfill(self, first_day: dt.date, last_day: dt.date, store: str | None = None) -> DataFrame:
        """Write every snapshot from ``first_day`` through ``last_day`` (those days are replaced)."""
        store = store or self.snapshot_store
        start = read_snapshot(self.spark, store, first_day - dt.timedelta(days=1))
        snaps = backfill_snapshots(start, self.tables, self.catalog, first_day, last_day)
        write_snapshot(snaps, store)
        return read_snapshots(self.spark, store).filter(
            F.col("business_date").between(F.lit(first_day), F.lit(last_day))
        )

    def reanchor(self, day: dt.date, polled_from: dt.datetime, polled_until: dt.datetime, start: dt.datetime) -> DataFrame:
        """Restate the stored snapshot of ``day`` from later polls taken in [polled_from, polled_until).

        The polls are brought to the end of ``day`` by the rules of the bootstrap, with
        bets paid from ``start`` on.  The restated day goes to a store of its own, from
        which ``roll_forward(next day, store=...)`` can go on, so the rolled balances
        stay as they were and a rerun replaces the day by the same rows.
        """
        polls = self.catalog.owned(first_polls(self.tables.wallet_repolls, polled_from, polled_until)).checkpoint(eager=True)
        repolled = bring_to_cutoff(self.tables, self.catalog, polls, start, day_span(day)[1], self.rules)
        restated = reanchored(self.catalog.owned(read_snapshot(self.spark, self.snapshot_store, day)), repolled)
        overwrite_day(restated, self.reanchored_store, day)
        stored = self.spark.read.schema(restated.schema).parquet(self.reanchored_store)
        return stored.filter(F.col("business_date") == F.lit(day))

    def discrepancy_report(self, day: dt.date, snapshot: DataFrame, k: int = 100) -> DataFrame:
        return revenue_discrepancy_top(
            self.tables.ledger, self.tables.daily_summary, snapshot, self.tables.members,
            day, k, self.rules, self.tables.between("ledger", *day_span(day)),
        )

    def publish_report(self, day: dt.date, snapshot: DataFrame, history: str | None = None,
                       replace_day: bool = False) -> DataFrame:
        """Append the day's report to the history; return the history rows of that day."""
        history = history or self.history_path
        history_append(self.discrepancy_report(day, snapshot), history, day if replace_day else None)
        return read_history(self.spark, history).filter(F.col("business_date") == F.lit(day))

    def daily_close(self, day: dt.date, store: str | None = None) -> DataFrame:
        """Roll ``day`` forward, then publish its report and its newly negative wallets.

        The side outputs read the written snapshot.  A rerun replaces the
        snapshot and audit partitions of the day and adds no history rows
        when nothing changed.
        """
        snap = self.roll_forward(day, store)
        self.publish_report(day, snap)
        negative = newly_negative_wallets(snap).withColumn("business_date", F.lit(day))
        overwrite_day(negative, self.audit_store, day)
        return snap
