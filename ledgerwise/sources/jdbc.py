"""Relational sources reached over JDBC: query scans, sliced parallel scans and exports.

Connections are supplied by the caller (URL, user, password, driver); this
module holds none.  Lock hints such as ``with(nolock)`` stay in the query
text, since JDBC isolation settings apply to writes only.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def jdbc_query_scan(
    spark: SparkSession, connection: Mapping[str, str], query: str, fetch_size: int = 10_000
) -> DataFrame:
    """The result of one query, read through a single connection."""
    return (
        spark.read.format("jdbc")
        .options(**connection)
        .option("query", query)
        .option("fetchsize", fetch_size)
        .load()
    )


def time_slices(
    column: str, bounds: Sequence[dt.datetime], literal: str = "'{:%Y-%m-%d %H:%M:%S}'"
) -> list[str]:
    """Half-open predicates ``bounds[i] <= column < bounds[i+1]``.

    Consecutive slices share only a bound that one side excludes, so a row
    on a boundary is read exactly once, however the range is cut.
    """
    edges = sorted(bounds)
    return [
        f"{column} >= {literal.format(lo)} AND {column} < {literal.format(hi)}"
        for lo, hi in zip(edges, edges[1:])
    ]


def jdbc_partitioned_scan(
    spark: SparkSession,
    connection: Mapping[str, str],
    table: str,
    predicates: Sequence[str],
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read ``table`` in parallel, one partition (and connection) per predicate."""
    props = {k: v for k, v in connection.items() if k != "url"}
    props["fetchsize"] = str(fetch_size)
    return spark.read.jdbc(connection["url"], table, predicates=list(predicates), properties=props)


def jdbc_export(
    df: DataFrame, path: str, rows_per_file: int = 1_000_000
) -> None:
    """Write a relational read as numbered Parquet files of at most ``rows_per_file`` rows."""
    df.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).parquet(path)
