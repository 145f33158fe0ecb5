"""Proofs of balances against plain SQL, and their rules on hand-made rows."""

import datetime as dt
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerwise.operators import proofs as rules
from ledgerwise.plans import proofs
from ledgerwise.plans.daily import DAY, PERIOD
from ledgerwise.plans.jobs import WalletJobs, day_span
from ledgerwise.schemas import LEDGER, SNAPSHOT
from ledgerwise.sources.activity import ACTIVITY, ActivityStore, StoredTables
from ledgerwise.sources.files import ledger_month_scan, write_ledger_months


def _rows(df):
    return sorted(map(str, df.collect()))


def _spoil_other_folders(store: Path, kept: str) -> int:
    """Overwrite the data files of all partitions but ``kept`` with text no reader accepts."""
    spoilt = [f for f in store.glob("*=*/*.parquet") if f.parent.name != kept]
    for file in spoilt:
        file.write_text("not a table")
        file.with_name(f".{file.name}.crc").unlink(missing_ok=True)
    return len(spoilt)


def test_a_day_is_rolled_from_the_store_without_opening_others(spark, data_dir, tmp_path):
    folder, store = f"{data_dir}/sf0.001", ActivityStore(spark, str(tmp_path / "activity"))
    plain = WalletJobs(spark, folder)
    plain.bootstrap(PERIOD)
    for name in ACTIVITY:
        store.add(name, plain.tables.read(name))
    from_store = WalletJobs(spark, folder, out_dir=plain.out + "-stored", activity=store)
    assert _rows(from_store.bootstrap(PERIOD)) == _rows(plain.bootstrap(PERIOD))
    expected = _rows(plain.roll_forward(DAY))
    for name in ACTIVITY:
        assert _spoil_other_folders(tmp_path / "activity" / name, f"business_date={DAY}") > 20
    assert _rows(from_store.roll_forward(DAY)) == expected


def test_store_keeps_late_rows_once(spark, data_dir, tmp_path):
    tables = WalletJobs(spark, f"{data_dir}/sf0.001").tables
    store = ActivityStore(spark, str(tmp_path / "activity"))
    for name, table in ACTIVITY.items():
        rows = tables.read(name)
        late = F.pmod(F.xxhash64(table.key or "member_id"), F.lit(3)) == 0
        for part in (rows.filter(~late), rows.filter(late), rows):
            store.add(name, part)
        stored = StoredTables(spark, "", store).read(name)
        expected = rows.distinct() if table.key else rows
        assert stored.exceptAll(expected).isEmpty() and expected.exceptAll(stored).isEmpty()


def test_money_proof_opens_only_its_months(spark, tmp_path):
    # Made-up entries: 10 comes in, 4 go to a wallet, and one entry of 3 is lost.
    at = dt.datetime
    entries = [
        (1, 7, at(2026, 2, 1), "ThirdPayment", 5, 0, 5), (2, 7, at(2026, 3, 11), "ThirdPayment", 10, 5, 15),
        (2, 7, at(2026, 3, 11), "ThirdPayment", 10, 5, 15), (4, 7, at(2026, 3, 12), "main to nowhere", -4, 18, 14),
    ]
    ledger = spark.createDataFrame([(*e[:4], *map(Decimal, e[4:]), None) for e in entries], LEDGER)
    write_ledger_months(ledger, str(tmp_path / "months"))
    assert _spoil_other_folders(tmp_path / "months", "month=2026-03-01") == 1
    first, last = dt.date(2026, 3, 10), dt.date(2026, 3, 31)
    snaps = [(first, 7, 1, "k", None, Decimal(2), Decimal(0), Decimal(2), None), (last, 7, 1, "k", None, Decimal(2), Decimal(5), Decimal(7), None),
             (last, 8, 1, "k", None, Decimal(0), Decimal(0), Decimal(0), None)]
    summary = spark.createDataFrame([(first, 7, "G", Decimal(-1)), (first, 9, "G", Decimal(2))], "business_date date, member_id long, game_type string, house_revenue decimal(18,2)")
    found = rules.member_money_proof(
        ledger_month_scan(spark, str(tmp_path / "months"), *day_span(first, last)), spark.createDataFrame(snaps, SNAPSHOT), summary, first, last)
    assert {r.member_id: tuple(None if v is None else int(v) for v in r[1:]) for r in found.collect()} == {
        7: (5, 10, 4, 14, 3, 2, 1, 7, 0), 8: (None, 0, 0, None, 0, 0, 0, 0, 0), 9: (None, 0, 0, None, 0, 0, -2, 0, 2)}


def test_negative_run_of_a_wallet_that_recovers_and_falls_again(spark):
    days = [dt.date(2026, 3, 9) + dt.timedelta(days=i) for i in range(6)]
    closings = {1: [-5, -5, 3, -1, -1, -2], 2: [-1] * 6, 3: [-1, -1, -1, -1, -1, 0], 4: [None, None, None, 0, -1, -1]}
    rows = [(d, m, 11, "k", None, None, None, Decimal(c), None) for m, own in closings.items() for d, c in zip(days, own, strict=True) if c is not None]
    found = rules.negative_runs(spark.createDataFrame(rows, SNAPSHOT), days[-1]).collect()
    assert {r.member_id: r.negative_since for r in found} == {1: days[3], 2: days[0], 4: days[4]}


def test_reanchored_day_can_be_repeated_and_rolled_on(spark, data_dir):
    jobs = WalletJobs(spark, f"{data_dir}/sf0.001")
    jobs.bootstrap(PERIOD)
    jobs.backfill(DAY, proofs.REANCHOR_DAY)
    first = _rows(jobs.reanchor(proofs.REANCHOR_DAY, *proofs.REPOLLED, PERIOD.start))
    again = jobs.reanchor(proofs.REANCHOR_DAY, *proofs.REPOLLED, PERIOD.start)
    assert _rows(again) == first
    assert again.filter("repolled is null and closing <> rolled").isEmpty()
    assert again.filter("closing <> opening + delta").isEmpty()
    closing = {(r.member_id, r.product_id): r.closing for r in again.collect()}
    rolled = jobs.roll_forward(proofs.REANCHOR_DAY + dt.timedelta(days=1), store=jobs.reanchored_store).collect()
    assert all(r.opening == closing.get((r.member_id, r.product_id), 0) for r in rolled) and len(rolled) >= len(closing)
