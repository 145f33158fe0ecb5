"""Global row positions without funnelling all rows through one task.

``row_number()`` over an unpartitioned window moves every row into a single
partition.  Instead the rows are range-partitioned and sorted by Spark, each
row records its partition and its index within it, and a tiny table of
per-partition counts (one row per partition) turns those into global
positions.  The sorted rows are checkpointed first so the counts and the
indexes come from the same materialised partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_position(df: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """Add the 1-based position of each row in ``order`` (ties in any order)."""
    ranked = (
        df.orderBy(*order)
        .withColumn("_pos_part", F.spark_partition_id())
        .withColumn("_pos_id", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ranked.groupBy("_pos_part").agg(F.count(F.lit(1)).alias("_pos_n"))
    before = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pos_part", F.coalesce(F.sum("_pos_n").over(before), F.lit(0)).alias("_pos_off"))
    local = F.col("_pos_id") - F.shiftleft(F.col("_pos_part").cast("long"), 33)
    return (
        ranked.join(F.broadcast(offsets), "_pos_part")
        .withColumn(name, (F.col("_pos_off") + local + 1).cast("long"))
        .drop("_pos_part", "_pos_id", "_pos_off")
    )
