"""Where jobs keep intermediate and output data.

On a cluster that is the shared folder named by ``spark.checkpoint.dir``; it
is read from the session.  Only a local session without that setting gets a
fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_OWN_KEY = "ledgerwise.work.dir"


def work_dir(spark: SparkSession) -> str:
    """The shared work folder of this session."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    own = spark.conf.get(_OWN_KEY, None)
    if own:
        return own
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    own = tempfile.mkdtemp(prefix="ledgerwise-")
    spark.sparkContext.setCheckpointDir(own + "/checkpoints")
    spark.conf.set(_OWN_KEY, own)
    return own


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the work folder, for one run of a job."""
    return f"{work_dir(spark)}/ledgerwise/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a fresh folder of the shared work folder and read it back.

    The written table cuts the lineage and outlives any executor.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, name)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
