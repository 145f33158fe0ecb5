"""Sources and sinks on small frames built here."""

import datetime as dt
import decimal

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ledgerwise.schemas import CORRECTIONS
from ledgerwise.sources.files import csv_export, csv_scan, multi_file_scan
from ledgerwise.sources.jdbc import time_slices
from ledgerwise.sources.stores import history_append, read_history, read_snapshots, write_snapshot

D = decimal.Decimal


def test_time_slices_are_half_open_and_cover_the_range():
    cuts = [dt.datetime(2026, 2, 24, 16), dt.datetime(2026, 2, 27, 16), dt.datetime(2026, 3, 2, 16)]
    preds = time_slices("bet_at", cuts)
    assert preds == [
        "bet_at >= '2026-02-24 16:00:00' AND bet_at < '2026-02-27 16:00:00'",
        "bet_at >= '2026-02-27 16:00:00' AND bet_at < '2026-03-02 16:00:00'",
    ]


def test_time_slices_put_boundary_rows_in_one_slice(spark):
    cuts = [dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 3)]
    rows = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 2)), (2, dt.datetime(2026, 3, 1, 5)), (3, dt.datetime(2026, 3, 3))],
        "id long, bet_at timestamp_ntz",
    )
    preds = time_slices("bet_at", cuts, literal="timestamp_ntz'{:%Y-%m-%d %H:%M:%S}'")
    hits = [rows.filter(p).count() for p in preds]
    assert hits == [1, 1]


def test_csv_scan_makes_unparsable_values_null(spark, tmp_path):
    # Made-up correction rows for this test, one with a broken amount.
    path = tmp_path / "c.csv"
    path.write_text(
        "correction_id,member_id,product_id,mode,amount,remark\n"
        "1,10,11,set,5.00,\"fixed, by desk\"\n"
        "2,10,11, add,abc,typo\n"
    )
    from pyspark.sql import types as T

    schema = T.StructType([*CORRECTIONS.fields, T.StructField("remark", T.StringType())])
    rows = csv_scan(spark, str(path), schema, CORRECTIONS.fieldNames()).orderBy("correction_id").collect()
    assert rows[0].amount == D("5.00") and rows[0].mode == "set"
    assert rows[1].amount is None and rows[1].mode == " add"


def test_csv_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame(
        [(1, dt.datetime(2026, 3, 1, 8, 0, 0, 123456), D("1.50"))], "id long, at timestamp_ntz, amount decimal(18,2)"
    )
    csv_export(df, str(tmp_path / "x"))
    assert csv_scan(spark, str(tmp_path / "x"), df.schema).collect() == df.collect()
    header = next(p for p in (tmp_path / "x").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "id,at,amount"


def _snapshot(spark, day, rows):
    from ledgerwise.schemas import SNAPSHOT

    return spark.createDataFrame(
        [(day, m, p, "k", dt.datetime(2026, 3, 1), D(o), D("0"), D(o), dt.datetime(2026, 3, 1)) for m, p, o in rows],
        SNAPSHOT,
    )


def test_snapshot_store_replaces_only_the_written_day(spark, tmp_path):
    store = str(tmp_path / "s")
    d9, d10 = dt.date(2026, 3, 9), dt.date(2026, 3, 10)
    write_snapshot(_snapshot(spark, d9, [(1, 1, "5")]), store)
    write_snapshot(_snapshot(spark, d10, [(1, 1, "6"), (2, 1, "1")]), store)
    write_snapshot(_snapshot(spark, d10, [(1, 1, "7")]), store)
    got = sorted((r.business_date, r.member_id, str(r.closing)) for r in read_snapshots(spark, store).collect())
    assert got == [(d9, 1, "5.00"), (d10, 1, "7.00")]


def _report(spark, day, rows):
    from ledgerwise.schemas import REPORT

    return spark.createDataFrame(
        [(m, "n", D(v), D(0), D(0), D(0), D(0), D(0), D(v), D(v), day) for m, v in rows], REPORT
    )


def test_stored_days_are_compressed_well(spark, tmp_path):
    store = str(tmp_path / "snapshots")
    write_snapshot(_snapshot(spark, dt.date(2026, 3, 9), [(1, 1, "5")]), store)
    files = list((tmp_path / "snapshots").rglob("*.parquet"))
    assert files
    assert {pq.ParquetFile(f).metadata.row_group(0).column(0).compression for f in files} == {"ZSTD"}


def test_history_append_is_idempotent_and_can_replace_a_day(spark, tmp_path):
    hist = str(tmp_path / "h")
    d10, d11 = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    history_append(_report(spark, d10, [(1, "1"), (2, "2")]), hist)
    history_append(_report(spark, d10, [(1, "1"), (2, "2")]), hist)
    history_append(_report(spark, d11, [(1, "3")]), hist)
    assert read_history(spark, hist).count() == 3
    history_append(_report(spark, d10, [(1, "9")]), hist)
    assert read_history(spark, hist).filter(F.col("business_date") == d10).count() == 3
    history_append(_report(spark, d10, [(1, "9")]), hist, replace_day=d10)
    days = {(r.business_date, r.member_id) for r in read_history(spark, hist).collect()}
    assert days == {(d10, 1), (d11, 1)}


def test_replacing_a_day_with_nothing_clears_it(spark, tmp_path):
    hist = str(tmp_path / "h")
    d10, d11 = dt.date(2026, 3, 10), dt.date(2026, 3, 11)
    history_append(_report(spark, d10, [(1, "1")]), hist)
    history_append(_report(spark, d11, [(1, "3")]), hist)
    history_append(_report(spark, d10, []), hist, replace_day=d10)
    assert [r.business_date for r in read_history(spark, hist).collect()] == [d11]


def test_csv_export_keeps_spaces(spark, tmp_path):
    rows = spark.createDataFrame([(" a ",)], "name string")
    csv_export(rows, str(tmp_path / "c"))
    assert csv_scan(spark, str(tmp_path / "c"), rows.schema).first().name == " a "


def test_multi_file_scan_fills_a_missing_column_and_skips_other_files(spark, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "n")], "entry_id long, note string").coalesce(1).write.parquet(f"{folder}/log_1")
    spark.createDataFrame([(2,)], "entry_id long").coalesce(1).write.parquet(f"{folder}/log_2")
    (tmp_path / "in").mkdir()
    for k in (1, 2):
        part = next((tmp_path / f"log_{k}").glob("part-*.parquet"))
        (tmp_path / "in" / f"account_log_{k}.parquet").write_bytes(part.read_bytes())
    (tmp_path / "in" / "readme.txt").write_text("not a table")
    schema = spark.createDataFrame([], "entry_id long, note string").schema
    found = multi_file_scan(spark, f"{folder}/in", "account_log", schema)
    assert {tuple(r) for r in found.collect()} == {(1, "n"), (2, None)}
