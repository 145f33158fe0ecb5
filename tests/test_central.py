"""Central wallet snapshots and the month's watchlist against plain SQL, and balances at ties."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwise.functions import frames
from ledgerwise.operators import central as rules
from ledgerwise.operators.report import opening_central_balance
from ledgerwise.plans import central, central_sql, proofs, proofs_sql
from ledgerwise.schemas import LEDGER
from ledgerwise.sources.tables import load_tables
from tests.compare import assert_same, duck

CASES = [
    (central.central_wallet_backfill, central_sql.CENTRAL_WALLET_BACKFILL_SQL),
    (central.discrepancy_watchlist, central_sql.DISCREPANCY_WATCHLIST_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    folder = f"{data_dir}/sf0.01"
    assert assert_same(job(spark, folder), duck(folder), sql) > 0


def test_balances_from_day_ends_equal_the_search_of_all_entries(spark, data_dir):
    at, days = dt.datetime, (dt.date(2026, 3, 1), dt.date(2026, 3, 6))
    # Made-up entries: ties around a midnight and within an instant, and members silent on all days asked for.
    made_up = [
        (1, at(2026, 3, 2, 23), 9, 8), (1, at(2026, 3, 3, 1), 3, 4), (2, at(2026, 3, 2, 23), 1, 2), (2, at(2026, 3, 3, 1), 3, 4),
        (3, at(2026, 3, 3), 5, 6), (3, at(2026, 3, 3), 4, 7), (4, at(2026, 1, 1), 1, 2), (5, at(2026, 5, 1), 6, 7), (5, at(2026, 5, 1), 5, 8),
    ]
    rows = [(i, m, t, "x", Decimal(0), Decimal(b), Decimal(a), None) for i, (m, t, b, a) in enumerate(made_up)]
    for ledger in (spark.createDataFrame(rows, LEDGER), load_tables(spark, f"{data_dir}/sf0.001").ledger):
        found = {tuple(r) for r in rules.midnight_balances(rules.day_ends(ledger), *days).collect()}
        expected = set()
        for day in (days[0] + dt.timedelta(days=i) for i in range(6)):
            expected |= {(day, r.member_id, r.central_opening) for r in opening_central_balance(ledger, day).collect()}
        assert found == expected


@pytest.mark.parametrize("job,sql", [CASES[0], (proofs.activity_store_load, proofs_sql.ACTIVITY_STORE_LOAD_SQL)], ids=["central", "store"])
def test_odd_rows(spark, data_dir, job, sql):
    folder = f"{data_dir}/odd"
    assert_same(job(spark, folder), duck(folder), sql)


def test_midnights_need_no_grouping_and_small_tasks(spark, monkeypatch):
    at = dt.datetime(2026, 3, 2, 12)
    rows = [(i, i % 40, at, "x", Decimal(0), Decimal(1), Decimal(2), None) for i in range(200)]
    ends = rules.day_ends(spark.createDataFrame(rows, LEDGER)).checkpoint(eager=True)
    monkeypatch.setattr(frames, "TASK_ROWS", 50)
    found = rules.midnight_balances(ends, dt.date(2026, 3, 1), dt.date(2026, 3, 10))
    assert "Aggregate" not in found._jdf.queryExecution().executedPlan().toString()
    sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 400 and len(sizes) > 4
