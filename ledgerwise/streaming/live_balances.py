"""Current wallet balances between daily closes, from streams of settled bets and ledger entries.

Rows may arrive late, twice and in any order.  So the state is no balance but
what balances are made of.  Each micro-batch:

1. turns its rows into changes of wallets and lands them by business day under
   its batch id (a replayed batch overwrites its own landing);
2. sums up the days it touched again: per wallet and day the total change, the
   lowest point of the running total and the time of the last event.

These day sums are all that :func:`live_balances` adds up.  Only for wallets
that fell below zero it opens the events, and only of the day on which they did.
Bets and entries that arrive twice count once, also across batches.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerwise.functions.exprs import money
from ledgerwise.functions.frames import SideSizes
from ledgerwise.functions.windows import running_sums, scan_frame
from ledgerwise.operators.activity import WALLET_KEYS, bets_on_wallets, paid_in, wallet_transfers
from ledgerwise.operators.audit import wallet_events
from ledgerwise.operators.catalog import Catalog
from ledgerwise.schemas import BETS, LEDGER, MONEY, TS
from ledgerwise.sources.stores import overwrite_partitions, path_exists, together_by_day

EVENTS = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("product_id", T.IntegerType()),
    T.StructField("event_at", TS), T.StructField("source", T.StringType()), T.StructField("source_id", T.LongType()),
    T.StructField("change", MONEY), T.StructField("business_date", T.DateType()),
])
LANDED = T.StructType([*EVENTS.fields, T.StructField("batch_id", T.LongType())])
DAYS = T.StructType([
    T.StructField("member_id", T.LongType()), T.StructField("product_id", T.IntegerType()),
    T.StructField("total", MONEY), T.StructField("lowest", MONEY), T.StructField("last_event_at", TS),
    T.StructField("business_date", T.DateType()),
])
DAY_KEYS = [*WALLET_KEYS, "business_date"]


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _within_days(events: DataFrame, catalog: Catalog) -> DataFrame:
    """Landed events, each once, with the running total of their wallet's day."""
    landed, name = events.select(*EVENTS.fieldNames()), "_event_chunk"
    once, chunk = scan_frame(landed.distinct(), DAY_KEYS, "event_at", name, catalog.rules, raw=landed)
    order = ["event_at", "source", "source_id"]
    return running_sums(once, DAY_KEYS, order, chunk, {"so_far": "change"}, cast_to=MONEY).drop(name)


def process_batch(
    batch: DataFrame,
    batch_id: int,
    wallets: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    work: str,
    since: dt.datetime,
    until: dt.datetime,
    sizes: SideSizes,
) -> None:
    """Land the changes of one micro-batch and sum up the days it touched."""
    spark = batch.sparkSession
    bets = batch.filter("bet_id IS NOT NULL").select(*BETS.fieldNames())
    ledger = batch.filter("entry_id IS NOT NULL").select(*LEDGER.fieldNames())
    paid = bets_on_wallets(paid_in(bets, since, until), members, catalog, wallets, sizes)
    changes = wallet_events(wallets, paid, wallet_transfers(ledger, catalog, since, until), until, sizes)
    landing = f"{work}/events"
    (
        together_by_day(changes.withColumn("business_date", F.to_date("event_at")))
        .withColumn("batch_id", F.lit(batch_id).cast("long"))
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy("business_date", "batch_id").parquet(landing)
    )
    landed = _read(spark, landing, LANDED)
    # One row per calendar day of the batch.
    days = [r.business_date for r in landed.filter(F.col("batch_id") == batch_id).select("business_date").distinct().collect()]
    if days:
        sums = _within_days(landed.filter(F.col("business_date").isin(days)), catalog).groupBy(*DAY_KEYS).agg(
            money(F.sum("change")).alias("total"), F.min("so_far").alias("lowest"), F.max("event_at").alias("last_event_at")
        )
        overwrite_partitions(together_by_day(sums.select(*DAYS.fieldNames())), f"{work}/days", "business_date")


def live_balances(spark: SparkSession, wallets: DataFrame, catalog: Catalog, work: str) -> DataFrame:
    """Every wallet's balance after all that has arrived, its last event and when it first fell below zero.

    ``wallets`` carry member_id, product_id and opening.  Wallets without
    events keep their opening.  An opening below zero is no fall: the time is
    that of the first event that leaves the balance below zero.
    """
    earlier = Window.partitionBy(*WALLET_KEYS).orderBy("business_date").rowsBetween(Window.unboundedPreceding, -1)
    opened = wallets.select(*WALLET_KEYS, "opening")
    days = _read(spark, f"{work}/days", DAYS).join(opened, WALLET_KEYS).withColumn(
        "start", F.col("opening") + F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    below = F.col("start") + F.col("lowest") < 0
    now = days.groupBy(*WALLET_KEYS).agg(
        F.sum("total").alias("total"), F.max("last_event_at").alias("last_event_at"),
        F.min(F.when(below, F.struct("business_date", "start"))).alias("fall"),
    ).checkpoint(eager=True)
    falls = now.filter("fall IS NOT NULL").select(*WALLET_KEYS, "fall.*")
    events = _read(spark, f"{work}/events", EVENTS).join(falls, DAY_KEYS, "left_semi")
    first = (
        _within_days(events, catalog).join(falls, DAY_KEYS).filter(F.col("start") + F.col("so_far") < 0)
        .groupBy(*WALLET_KEYS).agg(F.min("event_at").alias("first_negative_at"))
    )
    return opened.join(now, WALLET_KEYS, "left").join(first, WALLET_KEYS, "left").select(
        *WALLET_KEYS, "opening", money(F.col("opening") + F.coalesce("total", F.lit(0))).alias("balance"),
        "last_event_at", "first_negative_at",
    )


def start_live_balances(
    spark: SparkSession,
    wallets: DataFrame,
    members: DataFrame,
    catalog: Catalog,
    bets_dir: str,
    ledger_dir: str,
    work: str,
    since: dt.datetime,
    until: dt.datetime,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over two folders of arriving Parquet files; events count in [since, until).

    ``wallets`` carry member_id, product_id, polled_at and opening, and are read for every
    batch, so they should be a written table.  ``work`` holds the stream's
    checkpoint and its state; reuse it to resume after a stop.  With
    ``available_now`` the query processes what has arrived and stops.
    """
    sizes = SideSizes.measure(members, wallets, catalog.rules.max_broadcast_rows)
    arrivals = spark.readStream.schema(BETS).parquet(bets_dir).unionByName(
        spark.readStream.schema(LEDGER).parquet(ledger_dir), allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        process_batch(batch, batch_id, wallets, members, catalog, work, since, until, sizes)

    writer = arrivals.writeStream.foreachBatch(handle).option("checkpointLocation", f"{work}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
