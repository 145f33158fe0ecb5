"""Rules of the balance jobs on small rows built here, including awkward ones."""

import datetime as dt
import decimal
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerwise.functions.frames import DataCheckError
from ledgerwise.functions.ordering import with_position
from ledgerwise.operators import activity, audit, polls, report
from ledgerwise.operators.catalog import Catalog
from ledgerwise.plans.wallets import backfill_snapshots, bootstrap_snapshot, roll_forward_snapshot
from ledgerwise.schemas import (
    BETS, CORRECTIONS, DAILY_SUMMARY, GAME_MAP, LEDGER, MEMBERS, PRODUCTS, PROVIDER_BETS, WALLET_POLLS,
)
from ledgerwise.sources.tables import Tables

D = decimal.Decimal
T = dt.datetime


def frame(spark, schema, rows):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def small(spark):
    """One member with a wallet on the refund product, and a day of activity around its poll.

    All rows are made up for the test.
    """
    t = Tables(spark, "")
    t.products = frame(spark, PRODUCTS, [(11, "JadeSport"), (12, "JadeESport"), (4, "DuneLotto")])
    t.game_map = frame(spark, GAME_MAP, [("jadesport", "JadeSport"), ("jadesport", "JadeESport")])
    t.members = frame(spark, MEMBERS, [(1, "ann", T(2025, 1, 1)), (2, "bob", None)])
    t.wallet_polls = frame(
        spark, WALLET_POLLS, [(100, 1, 11, T(2026, 1, 3, 12), T(2026, 1, 3, 12), D("100.00"))]
    )
    t.corrections = frame(spark, CORRECTIONS, [])

    def bet(i, a, b, s, n):
        return (i, "ann", "JadeSport", a, b, D(s), D(n))

    t.bets = frame(spark, BETS, [
        bet(1, T(2026, 1, 3, 9), T(2026, 1, 3, 10), "10", "5"),      # paid before the poll: 0
        bet(2, T(2026, 1, 3, 11), T(2026, 1, 3, 13), "20", "30"),    # in flight: +50
        bet(2, T(2026, 1, 3, 11), T(2026, 1, 3, 13), "20", "30"),    # a copy: counts once
        bet(3, T(2026, 1, 3, 11), T(2026, 1, 3, 13), "20", "-10"),   # in flight, half lost: +10
        bet(4, T(2026, 1, 3, 12), T(2026, 1, 3, 14), "10", "4"),     # placed at the poll: +14
        bet(5, T(2026, 1, 3, 15), T(2026, 1, 3, 16), "25", "-25"),   # after the poll: -25
        bet(6, T(2026, 1, 4, 23), T(2026, 1, 5, 0), "40", "40"),     # paid at the cutoff: next day
        (7, None, "JadeSport", T(2026, 1, 3, 15), T(2026, 1, 3, 16), D("5"), D("5")),  # no player
        (8, "ann", "NoSuchGame", T(2026, 1, 3, 15), T(2026, 1, 3, 16), D("5"), D("5")),
    ])

    def entry(i, at, kind, amount, before, after):
        return (i, 1, at, kind, D(amount), D(before), D(after), None)

    t.ledger = frame(spark, LEDGER, [
        entry(1, T(2026, 1, 3, 11, 59), "main to jadesport", "-70", "500", "430"),   # before the poll
        entry(2, T(2026, 1, 3, 12), "main to jadesport", "-60", "430", "370"),       # at the poll: counts
        entry(3, T(2026, 1, 4, 8), "jadesport to main", "45", "370", "415"),
        entry(4, T(2026, 1, 4, 9), " jadesport to main", "1", "415", "416"),         # leading space
        entry(5, T(2026, 1, 4, 10), "Main to jadesport", "-1", "416", "415"),        # other case
        entry(10, T(2026, 1, 4, 23), "ThirdPayment", "1", "415", "416"),
        entry(11, T(2026, 1, 5, 9), "ThirdPayment", "200", "416", "616"),
        entry(12, T(2026, 1, 5, 10), "Payment-Adjustment", "-20", "616", "596"),
        entry(13, T(2026, 1, 5, 11), "PAYMENT-WITHDRAWAL", "-500", "596", "96"),
        entry(14, T(2026, 1, 5, 12), "Payment-BatchAdjuest", "8", "96", "104"),
    ])
    t.provider_bets = frame(spark, PROVIDER_BETS, [
        (1, "ANN", T(2026, 1, 3, 3), T(2026, 1, 3, 5), D("15"), D("0"), True),   # in flight in local time
        (2, "ANN", T(2026, 1, 3, 5), T(2026, 1, 3, 6), D("9"), D("0"), True),    # placed after the poll
        (3, "ANN", T(2026, 1, 3, 3), None, D("7"), None, False),                 # unsettled
    ])
    t.daily_summary = frame(spark, DAILY_SUMMARY, [
        (dt.date(2026, 1, 5), 1, "JadeSport", D("-30")),
        (dt.date(2026, 1, 5), 1, "JadeSport", D("-10")),   # a split row adds
        (dt.date(2026, 1, 5), 1, "Unknown", D("-99")),    # unresolved: left out
    ])
    return t


def test_bootstrap_worked_example(spark, small):
    catalog = Catalog.build(small.products, small.game_map)
    snap = bootstrap_snapshot(
        small, catalog, small.wallet_polls, T(2026, 1, 1), T(2026, 1, 5), materialize=False
    ).collect()
    assert len(snap) == 1
    row = snap[0]
    assert (row.opening, row.delta, row.closing) == (D("115.00"), D("64.00"), D("179.00"))
    assert row.as_of == T(2026, 1, 4, 23, 59, 59) and row.wallet_key == "jadesport"


def test_roll_forward_and_report_worked_example(spark, small):
    catalog = Catalog.build(small.products, small.game_map)
    boot = bootstrap_snapshot(small, catalog, small.wallet_polls, T(2026, 1, 1), T(2026, 1, 5), materialize=False)
    day = dt.date(2026, 1, 5)
    rolled = roll_forward_snapshot(boot, small, catalog, day)
    got = [(r.member_id, r.opening, r.delta, r.closing) for r in rolled.collect()]
    assert got == [(1, D("179.00"), D("40.00"), D("219.00"))]
    rows = report.revenue_discrepancy_top(small.ledger, small.daily_summary, rolled, small.members, day).collect()
    assert len(rows) == 1
    r = rows[0]
    # house_win counts every game type of the day, the unresolvable one too.
    assert (r.deposit, r.withdrawal, r.bonus, r.local_total, r.house_win) == (
        D("200.00"), D("-520.00"), D("8.00"), D("179.00"), D("-139.00"))
    assert (r.net_deposit, r.discrepancy, r.member_name) == (D("-320.00"), D("-181.00"), "ann")


def test_nearest_entry_prefers_the_closer_side_and_ties_take_the_lowest(spark):
    def ledger(first_at):
        return frame(spark, LEDGER, [
            (1, 1, first_at, "x", D("1"), D("469"), D("470"), None),
            (2, 1, T(2026, 1, 5, 0, 30), "x", D("1"), D("480"), D("481"), None),
            (3, 2, T(2026, 1, 5), "x", D("1"), D("7"), D("8"), None),  # exactly at midnight: before
        ])
    day = dt.date(2026, 1, 5)
    got = dict(report.opening_central_balance(ledger(T(2026, 1, 4, 23)), day).collect())
    assert got == {1: D("480.00"), 2: D("7.00")}
    got = dict(report.opening_central_balance(ledger(T(2026, 1, 4, 23, 30)), day).collect())
    assert got[1] == D("470.00")


def test_corrections_apply_in_id_order(spark):
    wallets = frame(spark, WALLET_POLLS, [
        (1, 1, 1, T(2026, 3, 1), None, D("10")),
        (2, 1, 2, T(2026, 3, 1), None, D("10")),
        (3, 1, 3, T(2026, 3, 1), None, D("10")),
    ])
    corr = frame(spark, CORRECTIONS, [
        (5, 1, 1, "add", D("3")), (2, 1, 1, "set", D("50")), (1, 1, 1, "add", D("100")),
        (7, 1, 1, "add", D("-1")), (9, 1, 2, "add", D("2.5")), (10, 1, 2, "Set", D("0")),
        (11, 9, 9, "set", D("1")),
    ])
    got = {r.product_id: (r.balance, r.corrections_applied) for r in polls.balance_corrections(wallets, corr).collect()}
    assert got == {1: (D("52.00"), 4), 2: (D("12.50"), 1), 3: (D("10.00"), 0)}


def test_poll_dedup_prefers_earliest_update_then_lowest_balance(spark):
    rows = frame(spark, WALLET_POLLS, [
        (1, 1, 1, T(2026, 3, 1), None, D("1")),
        (1, 1, 1, T(2026, 3, 1), T(2026, 3, 2), D("5")),
        (1, 1, 1, T(2026, 3, 1), T(2026, 3, 2), D("4")),
        (2, 1, 1, T(2026, 3, 1), None, D("3")),
        (2, 1, 1, T(2026, 3, 1), None, D("2")),
    ])
    got = {r.poll_id: r.balance for r in polls.dedup_by_key(rows).collect()}
    assert got == {1: D("4"), 2: D("2")}


def test_transfer_text_is_matched_exactly(spark):
    products = frame(spark, PRODUCTS, [(1, "Alpha"), (2, "QZ"), (3, "Casino99")])
    catalog = Catalog.build(products, frame(spark, GAME_MAP, []))
    kinds = ["main to alpha", "alpha to main", "main to ", " to main", " main to alpha", "Main to alpha",
             "main to QZ", "main to qz", "grandhall to main", "main to alpha to main", "main to beta"]
    ledger = frame(spark, LEDGER, [(i, 1, T(2026, 3, 1), k, D("1"), D("0"), D("1"), None) for i, k in enumerate(kinds)])
    got = {kinds[r.entry_id]: (r.direction, r.wallet_key, r.product_id)
           for r in activity.classify_transfers(ledger, catalog).collect()}
    assert got == {
        "main to alpha": ("in", "alpha", 1),
        "alpha to main": ("out", "alpha", 1),
        "main to QZ": ("in", "QZ", 2),
        "main to qz": ("in", "qz", None),
        "grandhall to main": ("out", "grandhall", 3),
        "main to alpha to main": ("in", "alpha to main", None),
        "main to beta": ("in", "beta", None),
    }


def test_duplicate_wallet_keys_and_game_types_fail(spark):
    with pytest.raises(DataCheckError):
        Catalog.build(frame(spark, PRODUCTS, [(1, "Alpha"), (2, "ALPHA")]), frame(spark, GAME_MAP, []))
    with pytest.raises(DataCheckError):
        Catalog.build(
            frame(spark, PRODUCTS, [(1, "Alpha"), (2, "Beta")]),
            frame(spark, GAME_MAP, [("alpha", "G"), ("beta", "G")]),
        )


def _hot_ledger(spark, seed=7):
    """Made-up ledger rows: one very active member, a few quiet ones, shared instants."""
    rng = random.Random(seed)
    rows, eid = [], 0
    for member, n in ((1, 400), (2, 5), (3, 1), (4, 30)):
        for _ in range(n):
            eid += 1
            at = T(2026, 3, 1) + dt.timedelta(minutes=rng.randrange(0, 3 * 24 * 60, 7))
            amount = D(rng.randrange(-5000, 5000)) / 100
            rows.append((eid, member, at, "x", amount, D("0"), amount, None))
    return frame(spark, LEDGER, rows)


@pytest.mark.parametrize("max_chunk_rows", [1_000_000, 3])
def test_chunked_scans_equal_plain_windows(spark, max_chunk_rows):
    """Plain windows against chunked scans; with a tiny bound most hours are cut into seconds."""
    from ledgerwise.config import WalletRules

    ledger = _hot_ledger(spark)
    rules = WalletRules(max_chunk_rows=max_chunk_rows)
    w = Window.partitionBy("member_id").orderBy("posted_at", "entry_id")
    plain = ledger.select(
        "entry_id",
        F.lag("entry_id").over(w).alias("p_id"),
        F.lag("balance_after").over(w).alias("p_bal"),
        F.sum("amount").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("run"),
    )
    prev = audit.ledger_with_previous(ledger, rules)
    runs = audit.ledger_running_total(ledger, rules)
    mine = prev.select("entry_id", F.col("prev_entry_id").alias("p_id"), F.col("prev_balance_after").alias("p_bal")).join(
        runs.select("entry_id", F.col("running_amount").alias("run")), "entry_id"
    )
    assert sorted(plain.collect()) == sorted(mine.select("entry_id", "p_id", "p_bal", "run").collect())


def test_positions_follow_the_order_with_nulls_last(spark):
    rng = random.Random(3)
    rows = [(i, T(2026, 3, 1) + dt.timedelta(hours=rng.randrange(5)) if rng.random() > 0.2 else None)
            for i in range(300)]
    df = frame(spark, "id long, at timestamp_ntz", rows).repartition(7)
    got = with_position(df, [F.col("at").asc_nulls_last(), "id"]).orderBy("position").collect()
    want = sorted(rows, key=lambda r: (r[1] is None, r[1] or T(1, 1, 1), r[0]))
    assert [r.position for r in got] == list(range(1, 301))
    assert [r.id for r in got] == [r[0] for r in want]


def test_backfill_equals_repeated_roll_forward(spark, data_dir):
    from ledgerwise.plans.daily import DAY, PERIOD
    from ledgerwise.plans.jobs import WalletJobs

    jobs = WalletJobs(spark, f"{data_dir}/sf0.001")
    boot = jobs.bootstrap(PERIOD)
    last = DAY + dt.timedelta(days=3)
    filled = backfill_snapshots(boot, jobs.tables, jobs.catalog, DAY, last).collect()
    stepwise, prev = [], boot
    day = DAY
    while day <= last:
        prev = roll_forward_snapshot(prev, jobs.tables, jobs.catalog, day).checkpoint(eager=True)
        stepwise.extend(prev.collect())
        day += dt.timedelta(days=1)
    assert sorted(filled) == sorted(stepwise)
    by_day = {}
    for r in filled:
        by_day[(r.business_date, r.member_id, r.product_id)] = r
    for (d, m, p), r in by_day.items():
        before = by_day.get((d - dt.timedelta(days=1), m, p))
        if before is not None:
            assert before.closing == r.opening


def test_unresolved_activity_strict_mode_fails(spark, small):
    catalog = Catalog.build(small.products, small.game_map)
    bets = activity.settled_bets(small.bets, None, None)
    rows = audit.unresolved_activity(bets, small.ledger, small.members, catalog).collect()
    got = {(r.source, r.label, r.reason): r.row_count for r in rows}
    assert got[("bet", "NoSuchGame", "product")] == 1
    assert got[("bet", "JadeSport", "member")] == 1
    assert got[("transfer", " jadesport to main", "product")] == 1
    # Matching is case-sensitive: 'Main to ...' is not transfer-like at all.
    assert not any(label == "Main to jadesport" for _, label, _ in got)
    with pytest.raises(DataCheckError):
        audit.unresolved_activity(bets, small.ledger, small.members, catalog, strict=True)


def test_negative_wallet_audits_honour_exclusions_and_limits(spark):
    from ledgerwise.schemas import SNAPSHOT

    day = dt.date(2026, 3, 10)
    rows = [
        (day, m, p, "k", T(2026, 3, 1), D(o), D(c) - D(o), D(c), T(2026, 3, 10, 23, 59, 59))
        for m, p, o, c in [(1, 1, "5", "-3"), (2, 1, "0", "-9"), (3, 2, "-1", "-4"), (4, 12, "2", "-50"), (5, 1, "-2", "-2")]
    ]
    snap = frame(spark, SNAPSHOT, rows)
    assert [r.member_id for r in audit.newly_negative_wallets(snap).collect()] == [4, 2, 1]
    assert [r.member_id for r in audit.newly_negative_wallets(snap, exclude=[12], k=1).collect()] == [2]
    assert [r.member_id for r in audit.negative_active_wallets(snap, exclude=[12]).collect()] == [2, 3, 1]


def test_catalog_has_no_size_limit(spark):
    from ledgerwise.operators.catalog import Catalog

    products = spark.range(100, 100_200).select(
        F.col("id").cast("int").alias("product_id"), F.concat(F.lit("Game"), "id").alias("name"))
    game_map = spark.range(100, 100_200).select(
        F.concat(F.lit("type"), "id").alias("game_type"), F.concat(F.lit("game"), "id").alias("wallet_key"))
    catalog = Catalog.build(products, game_map)
    assert catalog.games.filter("product_id IS NOT NULL").count() == 100_100
