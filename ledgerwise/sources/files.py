"""File sources and sinks: headed CSV, multi-file folders and a month-partitioned ledger."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.functions.exprs import ntz
from ledgerwise.schemas import LEDGER


def csv_export(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files (no index column), replacing ``path``.

    Money keeps its two decimals, times their full precision and text its spaces.
    """
    (
        df.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
        .csv(path)
    )


def csv_scan(
    spark: SparkSession, path: str, schema: T.StructType, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read headed CSV with an explicit schema; unparsable values become null.

    ``schema`` lists every column of the file in order; ``columns`` keeps a
    subset.  Strings are not trimmed.
    """
    df = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]")
        .schema(schema)
        .csv(path)
    )
    return df.select(*columns) if columns else df


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a folder written by :func:`csv_export` with the schema it was written with."""
    return csv_scan(spark, path, schema)


def multi_file_scan(
    spark: SparkSession, folder: str, token: str, schema: T.StructType = LEDGER
) -> DataFrame:
    """All Parquet files of ``folder`` whose name contains ``token``, aligned by column name.

    A column missing from some files is null there; repeated rows are kept.
    """
    return (
        spark.read.schema(schema)
        .option("pathGlobFilter", f"*{token}*")
        .option("mergeSchema", True)
        .parquet(folder)
    )


def write_ledger_months(ledger: DataFrame, store: str) -> None:
    """Store the ledger partitioned by posting month (``month=YYYY-MM-01``)."""
    (
        ledger.withColumn("month", F.trunc(F.to_date("posted_at"), "month"))
        .write.mode("overwrite")
        .partitionBy("month")
        .parquet(store)
    )


def ledger_month_scan(
    spark: SparkSession, store: str, since: dt.datetime, until: dt.datetime
) -> DataFrame:
    """Ledger rows posted in [since, until), opening only the months the range needs.

    The filter on the ``month`` partition column prunes whole folders; the
    filter on ``posted_at`` is pushed into the Parquet scan.  Whole dates
    are compared, so no month of any year is skipped.
    """
    first_month = dt.date(since.year, since.month, 1)
    last_month = dt.date(until.year, until.month, 1)
    schema = T.StructType([*LEDGER.fields, T.StructField("month", T.DateType(), True)])
    return (
        spark.read.schema(schema)
        .parquet(store)
        .filter(F.col("month").between(F.lit(first_month), F.lit(last_month)))
        .filter((F.col("posted_at") >= ntz(since)) & (F.col("posted_at") < ntz(until)))
        .select(*LEDGER.fieldNames())
    )
