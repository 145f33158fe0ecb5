"""The input tables, read from a folder of Parquet files with explicit schemas."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwise.functions.exprs import ntz
from ledgerwise.schemas import INPUTS

#: The column that says when a row of an activity table took effect.
EVENT_TIME = {"ledger": "posted_at", "bets": "paid_at", "daily_summary": "business_date"}


class Tables:
    """Lazily read input tables of one folder (``<folder>/<name>.parquet``)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            schema = INPUTS.get(name)
            reader = self.spark.read
            if schema is not None:
                reader = reader.schema(schema)
            self._frames[name] = reader.parquet(self.path(name))
        return self._frames[name]

    def between(self, name: str, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        """Rows of an activity table that took effect in [since, until); either end may be open."""
        return self.in_span(getattr(self, name), name, since, until)

    @staticmethod
    def in_span(rows: DataFrame, name: str, since: dt.datetime | None, until: dt.datetime | None) -> DataFrame:
        at = F.col(EVENT_TIME[name])
        if since is not None:
            rows = rows.filter(at >= ntz(since))
        return rows if until is None else rows.filter(at < ntz(until))

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in INPUTS:
            raise AttributeError(name)
        return self.read(name)


def load_tables(spark: SparkSession, folder: str) -> Tables:
    return Tables(spark, folder)
