"""Ledger, bets and daily summary stored by business date, so that daily jobs open only the days they need.

A filter on a time of day cannot skip files of a table that is written in no order.  Here
every row lies in the folder of its date, and jobs that ask :class:`StoredTables` for a
span of time read no other folder.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.exprs import money_sum
from ledgerwise.functions.frames import drop_copies
from ledgerwise.schemas import INPUTS
from ledgerwise.sources.stores import path_exists, together_by_day
from ledgerwise.sources.tables import EVENT_TIME, Tables


@dataclass(frozen=True)
class ActivityTable:
    """What tells the rows of a stored table apart, and which of its columns adds up."""

    key: str | None
    amount: str


ACTIVITY = {
    "ledger": ActivityTable("entry_id", "amount"),
    "bets": ActivityTable("bet_id", "net"),
    "daily_summary": ActivityTable(None, "house_revenue"),
}


def _dated(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn("business_date", F.to_date(EVENT_TIME[name]))


class ActivityStore:
    """The activity tables under one folder, each partitioned by ``business_date``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """All stored rows with their ``business_date``; a filter on it opens only the folders it names."""
        own = [f for f in INPUTS[name].fields if f.name != "business_date"]
        schema = T.StructType([*own, T.StructField("business_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(self.path(name))

    def add(self, name: str, rows: DataFrame) -> None:
        """Add the rows that are not stored yet, each to its own date, however late it comes.

        Ledger entries and bets are stored once under their id.  Summary rows have none and
        add up, so equal ones are all kept; of rows equal to stored ones only those are new
        that outnumber them.  Adding the same rows again therefore changes nothing.
        """
        key = ACTIVITY[name].key
        new = _dated(rows.select(*INPUTS[name].fieldNames()), name)
        if key:
            new = drop_copies(new, key)
        if path_exists(self.spark, self.path(name)):
            days = new.select("business_date").distinct()
            known = self.read(name).join(days, "business_date", "left_semi").select(*new.columns)
            new = new.join(known.select(key, "business_date"), [key, "business_date"], "left_anti") if key else new.exceptAll(known)
        together_by_day(new.select(*new.columns)).write.mode("append").partitionBy("business_date").parquet(self.path(name))

    def control_totals(self, tables: Tables) -> DataFrame:
        """Rows and sums of every stored day, next to how many rows of ``tables`` were left out as repeats."""
        sides = []
        for name, table in ACTIVITY.items():
            source, none = F.lit(name).alias("source"), F.lit(0).cast("long")
            given = _dated(tables.read(name).select(EVENT_TIME[name]), name)
            sides += [
                self.read(name).select(source, "business_date", F.lit(1).alias("stored"), none.alias("given"), F.col(table.amount).alias("amount")),
                given.select(source, "business_date", none.alias("stored"), F.lit(1).alias("given"), F.lit(None).cast("decimal(18,2)").alias("amount")),
            ]
        return (
            reduce(DataFrame.unionByName, sides)
            .groupBy("source", "business_date")
            .agg(
                F.sum("stored").alias("row_count"),
                (F.sum("given") - F.sum("stored")).alias("repeated_rows"),
                money_sum("amount").alias("total"),
            )
            .filter(F.col("row_count") > 0)
        )


class StoredTables(Tables):
    """Input tables whose activity comes from an :class:`ActivityStore` and all else from ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, store: ActivityStore):
        super().__init__(spark, folder)
        self.store = store

    def read(self, name: str) -> DataFrame:
        return self.store.read(name).select(*INPUTS[name].fieldNames()) if name in ACTIVITY else super().read(name)

    def between(self, name: str, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        rows, day = self.store.read(name), F.col("business_date")
        if since is not None:
            rows = rows.filter(day >= F.lit(since.date()))
        if until is not None:
            rows = rows.filter(day <= F.lit((until - dt.timedelta(microseconds=1)).date()))
        return self.in_span(rows, name, since, until).select(*INPUTS[name].fieldNames())
