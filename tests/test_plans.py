"""Shapes of the physical plans: what must never appear, and what must reach the scans."""

import contextlib
import datetime as dt
import io
import re

import pytest

from ledgerwise.plans import wallets
from ledgerwise.plans.daily import DAY, LAST_DAY, PERIOD
from ledgerwise.plans.jobs import WalletJobs
from ledgerwise.operators import audit, report


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.fixture(scope="module")
def jobs(spark, data_dir):
    j = WalletJobs(spark, f"{data_dir}/sf0.001")
    j.bootstrap(PERIOD)
    return j


def _plans(jobs):
    t, c = jobs.tables, jobs.catalog
    clean = jobs.poll_extract(PERIOD.poll_first, PERIOD.poll_last)
    boot = wallets.bootstrap_snapshot(t, c, clean, PERIOD.start, PERIOD.cutoff, jobs.rules, materialize=False)
    from ledgerwise.sources.stores import read_snapshot

    prev = read_snapshot(jobs.spark, jobs.snapshot_store, DAY - dt.timedelta(days=1))
    return {
        "bootstrap": boot,
        "roll_forward": wallets.roll_forward_snapshot(prev, t, c, DAY),
        "backfill": wallets.backfill_snapshots(prev, t, c, DAY, LAST_DAY),
        "ledger_gaps": audit.ledger_gaps(t.ledger),
        "report_parts": report.discrepancy_rows(t.ledger, t.daily_summary, prev, DAY),
    }


def test_no_python_udfs_cartesian_products_or_nested_loops(jobs):
    for name, df in _plans(jobs).items():
        text = plan_text(df)
        for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert banned not in text, (name, banned)


def test_windows_are_always_partitioned(jobs):
    for name, df in _plans(jobs).items():
        for spec in re.findall(r"windowspecdefinition\(([^)]*)\)", plan_text(df)):
            assert "specifiedwindowframe" not in spec.split(",")[0].lower(), (name, spec)
        assert "Exchange SinglePartition" not in plan_text(df), name


def test_payout_and_posting_windows_reach_the_scans(jobs):
    text = plan_text(_plans(jobs)["bootstrap"])
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(paid_at,2026-02-25T00:00\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(paid_at,2026-03-10T00:00\)", text)
    assert re.search(r"PushedFilters: \[[^\]]*LessThan\(posted_at,2026-03-10T00:00\)", text)
    roll = plan_text(_plans(jobs)["roll_forward"])
    assert re.search(r"PartitionFilters: \[[^\]]*business_date", roll)


def test_scans_read_only_needed_columns(jobs):
    text = plan_text(_plans(jobs)["bootstrap"])
    for schema in re.findall(r"ReadSchema: (struct<[^\n]*>)", text):
        assert "note" not in schema


def test_roll_forward_never_shuffles_the_previous_snapshot(jobs):
    text = plan_text(_plans(jobs)["roll_forward"])
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert re.search(r"Location: InMemoryFileIndex \[[^\]]*snapshots", text)
    # No exchange may sit between the snapshot scan and the output: the only
    # shuffles left are the small ones over newcomers and the day's activity.
    assert "SortMergeJoin" not in text


def test_ledger_gaps_and_repeated_payouts_shuffle_their_rows_once(jobs):
    t = jobs.tables
    payouts = audit.duplicate_payouts(t.bets, t.members, PERIOD.start, PERIOD.cutoff)
    for name, df in {"ledger_gaps": audit.ledger_gaps(t.ledger), "payouts": payouts}.items():
        assert plan_text(df).count("Arguments: hashpartitioning(") == 1, name
