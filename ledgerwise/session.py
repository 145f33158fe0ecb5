"""Session settings for running the jobs on a large cluster.

The jobs rely on adaptive query execution: it coalesces small shuffle
partitions, turns joins with a small runtime side into broadcasts, and splits
skewed partitions of shuffle joins (one member can hold a large share of all
bets).  ``scale_settings`` sizes shuffles from the input volume so partitions
stay near a target size and fit executor memory.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

MB = 1 << 20


def scale_settings(input_bytes: int | None = None, partition_bytes: int = 128 * MB) -> dict[str, str]:
    """Runtime SQL settings for a run reading about ``input_bytes`` of Parquet."""
    shuffle_partitions = 200
    if input_bytes:
        # Decoded rows are several times larger than compressed Parquet.
        shuffle_partitions = max(200, int(input_bytes * 4 // partition_bytes))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(2 * partition_bytes),
        "spark.sql.adaptive.localShuffleReader.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions),
        "spark.sql.parquet.filterPushdown": "true",
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int | None = None) -> None:
    for key, value in scale_settings(input_bytes).items():
        spark.conf.set(key, value)
