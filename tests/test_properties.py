"""Aggregation-based rules against brute-force sequential versions on random rows."""

import datetime as dt
import decimal
import random

from ledgerwise.operators import polls
from ledgerwise.schemas import CORRECTIONS, WALLET_POLLS

D = decimal.Decimal


def _fold(balance, corrections):
    """Apply corrections one by one in id order, as a clerk would."""
    applied = 0
    for _, mode, amount in sorted(corrections):
        if mode == "set":
            balance, applied = amount, applied + 1
        elif mode == "add":
            balance, applied = balance + amount, applied + 1
    return balance, applied


def test_corrections_equal_a_sequential_fold(spark):
    rng = random.Random(11)
    wallets, corrections, cid = [], [], 0
    for w in range(60):
        balance = D(rng.randrange(-500, 5000)) / 100
        wallets.append((w, w % 7, w % 3, dt.datetime(2026, 3, 1), None, balance))
        for _ in range(rng.randrange(0, 6)):
            cid += rng.randrange(1, 4)
            mode = rng.choice(["set", "add", "add", "Set", "noop"])
            corrections.append((cid, w % 7, w % 3, mode, D(rng.randrange(-3000, 3000)) / 100))
    # Made-up corrections for wallets that do not exist.
    corrections.append((cid + 1, 99, 99, "set", D("1.00")))
    got = {
        r.poll_id: (r.balance, r.corrections_applied)
        for r in polls.balance_corrections(
            spark.createDataFrame(wallets, WALLET_POLLS), spark.createDataFrame(corrections, CORRECTIONS)
        ).collect()
    }
    assert len(got) == len(wallets)
    for poll_id, m, p, _, _, balance in wallets:
        mine = [(c, mode, a) for c, mm, pp, mode, a in corrections if (mm, pp) == (m, p)]
        want_balance, want_applied = _fold(balance, mine)
        assert got[poll_id] == (want_balance.quantize(D("0.01")), want_applied)


def test_poll_extract_keeps_one_row_per_wallet_and_poll(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        poll_id = rng.randrange(0, 120)
        member, product = poll_id % 40, poll_id % 3
        at = dt.datetime(2026, 3, 1) + dt.timedelta(hours=rng.randrange(0, 200))
        upd = None if rng.random() < 0.2 else at + dt.timedelta(hours=rng.randrange(0, 3))
        rows.append((poll_id, member, product, at, upd, D(rng.randrange(0, 1000))))
    df = spark.createDataFrame(rows, WALLET_POLLS)
    first, last = dt.datetime(2026, 3, 2), dt.datetime(2026, 3, 8, 23, 59, 59)
    clean, quarantine = polls.clean_polls(df, spark.createDataFrame([], CORRECTIONS), first, last)
    clean_rows = clean.collect()
    assert len({(r.member_id, r.product_id) for r in clean_rows}) == len(clean_rows)
    # Brute force: best row per poll id in range, then the earliest poll per wallet.
    best = {}
    for r in rows:
        if not (first <= r[3] <= last):
            continue
        key = (r[4] is None, r[4] or dt.datetime.min, r[5])
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    per_wallet = {}
    for _, r in best.values():
        w = (r[1], r[2])
        if w not in per_wallet or (r[3], r[0]) < (per_wallet[w][3], per_wallet[w][0]):
            per_wallet[w] = r
    assert sorted(tuple(r) for r in clean_rows) == sorted(per_wallet.values())
    assert clean.count() + quarantine.count() == len(best)


def _random_ledger(rng, n=400):
    """Made-up ledger rows around one midnight, with shared instants, copies and mixed letter case."""
    kinds = ["ThirdPayment", "thirdpayment", "Payment-Adjustment", "PAYMENT-WITHDRAWAL", "Payment to Deposit",
             "AffiliateWalletTrans", "Payment-BatchAdjuest", "VIP-Gift", "main to alpha", " payment-withdrawal"]
    midnight = dt.datetime(2026, 3, 10)
    rows = []
    for i in range(n):
        at = midnight + dt.timedelta(minutes=rng.choice([-90, -30, -30, 0, 30, 30, 600, 1500]))
        amount = D(rng.randrange(-5000, 5000)) / 100
        before = D(rng.randrange(0, 10000)) / 100
        rows.append((i, rng.randrange(0, 12), at, rng.choice(kinds), amount, before, before + amount, None))
    rows += rows[:15]
    return rows


def test_nearest_central_balance_equals_brute_force(spark):
    from ledgerwise.operators import report
    from ledgerwise.schemas import LEDGER

    rows = _random_ledger(random.Random(21))
    day = dt.date(2026, 3, 10)
    midnight = dt.datetime(2026, 3, 10)
    got = dict(report.opening_central_balance(spark.createDataFrame(rows, LEDGER), day).collect())
    want = {}
    for member in {r[1] for r in rows}:
        mine = [r for r in rows if r[1] == member]
        best = min(abs((r[2] - midnight).total_seconds()) for r in mine)
        values = [r[6] if r[2] < midnight else r[5] for r in mine if abs((r[2] - midnight).total_seconds()) == best]
        want[member] = min(values)
    assert got == want


def test_cash_flows_equal_brute_force(spark):
    from ledgerwise.operators import report
    from ledgerwise.schemas import LEDGER

    rows = _random_ledger(random.Random(22))
    day = dt.date(2026, 3, 10)
    got = {r.member_id: (r.deposit, r.withdrawal, r.bonus) for r in report.cash_flows(
        spark.createDataFrame(rows, LEDGER), day).collect()}
    want = {}
    for r in {r[0]: r for r in rows}.values():
        if not (dt.datetime(2026, 3, 10) <= r[2] < dt.datetime(2026, 3, 11)):
            continue
        kind, amount = r[3].lower(), r[4]
        dep = amount if kind in ("thirdpayment", "payment-adjustment", "payment to deposit") and amount > 0 else None
        wd = amount if kind in ("payment-withdrawal", "payment-adjustment") and amount < 0 else None
        bonus = amount if kind in ("affiliatewallettrans", "payment-batchadjuest") else None
        if dep is None and wd is None and bonus is None:
            continue
        d0, w0, b0 = want.get(r[1], (D(0), D(0), D(0)))
        want[r[1]] = (d0 + (dep or 0), w0 + (wd or 0), b0 + (bonus or 0))
    assert got == {k: tuple(x.quantize(D("0.01")) for x in v) for k, v in want.items()}
