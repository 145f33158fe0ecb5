"""Date-partitioned stores for daily snapshots and the discrepancy report history.

Parquet has no transactions, so a job that must replace a partition it also
reads first writes its result to a staging folder inside the store (folders
starting with ``_`` are invisible to readers), then replaces the partitions
from the staged copy.  Writes use dynamic partition overwrite: only the
partitions present in the written data are replaced.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwise.schemas import REPORT, SNAPSHOT

#: Every day repeats all wallets, which this codec stores in far fewer bytes than the default.
CODEC = "zstd"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this process created itself (a staging folder)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def overwrite_partitions(
    df: DataFrame, path: str, partition_col: str, stage: bool = False
) -> None:
    """Replace the partitions of ``path`` that ``df`` has rows for.

    With ``stage`` the result is written to a staging folder first, so that a
    plan reading the same partitions is fully evaluated before any of them
    is replaced.
    """
    spark = df.sparkSession
    staging = None
    if stage:
        staging = f"{path}/_staging-{uuid.uuid4().hex[:12]}"
        df.write.mode("overwrite").option("compression", CODEC).parquet(staging)
        df = spark.read.schema(df.schema).parquet(staging)
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", CODEC)
        .partitionBy(partition_col)
        .parquet(path)
    )
    if staging is not None:
        remove_own_dir(spark, staging)


def together_by_day(df: DataFrame) -> DataFrame:
    """Gather the rows of a business day in few tasks before a partitioned write.

    Otherwise every task writes a file for every day.  Days too large for one task are split.
    """
    return df.hint("rebalance", F.col("business_date"))


def overwrite_day(df: DataFrame, path: str, day: dt.date) -> None:
    """Replace the business day ``day`` of ``path`` by the rows of ``df``, also when there are none."""
    rows = df.filter(F.col("business_date") == F.lit(day)).drop("business_date")
    rows.write.mode("overwrite").option("compression", CODEC).parquet(f"{path}/business_date={day.isoformat()}")


def read_partitioned(
    spark: SparkSession, path: str, schema: T.StructType, partition_col: str
) -> DataFrame:
    """Read a store with its partition column typed as in ``schema``."""
    cols = schema.fieldNames()
    return spark.read.schema(schema).parquet(path).select(*cols)


def write_snapshot(snapshot: DataFrame, store: str, stage: bool = False) -> None:
    """Write snapshot rows, replacing exactly the business days they cover.

    Rows are sorted by day, member and product within each task, which the
    partitioned writer needs by day anyway; it keeps Parquet row-group
    statistics on ``member_id`` tight, so member lookups skip row groups.
    """
    rows = snapshot.select(*SNAPSHOT.fieldNames()).sortWithinPartitions("business_date", "member_id", "product_id")
    overwrite_partitions(rows, store, "business_date", stage)


def read_snapshots(spark: SparkSession, store: str) -> DataFrame:
    return read_partitioned(spark, store, SNAPSHOT, "business_date")


def read_snapshot(spark: SparkSession, store: str, day: dt.date) -> DataFrame:
    """One business day of a snapshot store (the other partitions are not opened)."""
    return read_snapshots(spark, store).filter(F.col("business_date") == F.lit(day))


def history_append(
    report: DataFrame,
    history: str,
    replace_day: dt.date | None = None,
    columns: Sequence[str] = tuple(REPORT.fieldNames()),
) -> None:
    """Add report rows to the history partitioned by ``business_date``.

    Rows identical to ones already stored for the same day are dropped, so
    appending the same report twice changes nothing.  With ``replace_day``
    that day holds only the new rows, or none if ``report`` has none.  The history is created
    when missing.  Only the affected days are rewritten, through a staging
    copy since they are also read.
    """
    spark = report.sparkSession
    report = report.select(*columns)
    if replace_day:
        overwrite_day(report.distinct(), history, replace_day)
        return
    if not path_exists(spark, history):
        overwrite_partitions(report.distinct(), history, "business_date", stage=False)
        return
    schema = T.StructType([report.schema[c] for c in columns])
    days = report.select("business_date").distinct()
    stored = read_partitioned(spark, history, schema, "business_date").join(
        F.broadcast(days), "business_date", "left_semi"
    )
    merged = stored.select(*columns).unionByName(report).distinct()
    overwrite_partitions(merged, history, "business_date", stage=True)


def read_history(spark: SparkSession, history: str) -> DataFrame:
    return read_partitioned(spark, history, REPORT, "business_date")
