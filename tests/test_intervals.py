"""Reviews between withdrawals and between polls: against plain SQL, and at equal instants."""

import dataclasses
import datetime as dt
from decimal import Decimal

import pytest

from ledgerwise.config import DEFAULT_RULES
from ledgerwise.operators import intervals
from ledgerwise.operators.catalog import Catalog
from ledgerwise.schemas import BETS, LEDGER, MEMBERS, PROVIDER_BETS
from ledgerwise.sources.tables import load_tables


def _at(hour, minute=0):
    return dt.datetime(2026, 3, 5, hour, minute)


# Made-up rows: one member "ann" with a few entries and bets at the same instants.
ANN = [(7, "ann", None)]


def _bets(spark, rows):
    return spark.createDataFrame([(i, n, g, b, p, Decimal(s), Decimal(w)) for i, n, g, b, p, s, w in rows], BETS)


def _ledger(spark, rows):
    return spark.createDataFrame([(i, 7, at, kind, Decimal(a), None, None, None) for i, at, kind, a in rows], LEDGER)


@pytest.mark.parametrize("max_chunk_rows", [1_000_000, 1])
def test_money_at_the_instant_of_a_withdrawal(spark, max_chunk_rows):
    rules = dataclasses.replace(DEFAULT_RULES, max_chunk_rows=max_chunk_rows)
    ledger = _ledger(spark, [
        (1, _at(1), "ThirdPayment", 50), (2, _at(2), "PAYMENT-withdrawal", -5), (3, _at(2), "AffiliateWalletTrans", 3),
        (4, _at(2), "Payment-Withdrawal", -6), (4, _at(2), "Payment-Withdrawal", -6), (5, _at(4), "Payment-Withdrawal", -7),
    ])
    bets = _bets(spark, [
        (1, "ann", "G", _at(1), _at(1, 59), 1, 10), (2, "ann", "G", _at(1), _at(2), 2, 20), (2, "ann", "G", _at(1), _at(2), 2, 20),
        (3, "ann", "G", _at(1), _at(4), 4, 40), (4, "Ann", "G", _at(1), _at(3), 8, 80), (5, None, "G", _at(1), _at(3), 8, 80),
    ])
    members = spark.createDataFrame(ANN, MEMBERS)
    found = intervals.withdrawal_review(ledger, bets, members, _at(2), _at(5), rules).collect()
    assert {r.entry_id: (r.previous_at, *map(int, r[5:])) for r in found} == {
        2: (None, 50, 0, 1, 10), 4: (_at(2), 0, 3, 0, 0), 5: (_at(2), 0, 0, 2, 20)}
    late = intervals.withdrawal_review(ledger, bets, members, _at(3), _at(5), rules).collect()
    assert [(r.entry_id, r.previous_at) for r in late] == [(5, _at(2))]
    assert intervals.withdrawal_review(ledger.limit(0), bets, members, _at(2), _at(5), rules).isEmpty()


def test_polls_include_stakes_of_their_instant_but_not_payouts(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    catalog = Catalog.build(tables.products, tables.game_map)
    game, key = catalog.games.filter("product_id = 11").select("game_type", "wallet_key").first()
    bets = _bets(spark, [(1, "ann", game, _at(1), _at(3), 5, 9), (2, "ann", game, _at(3), _at(5), 2, -2), (3, "ann", game, _at(0), _at(1), 1, 1)])
    utc = dt.timedelta(hours=8)
    tickets = spark.createDataFrame(
        [(1, "ANN", _at(2) - utc, _at(3) - utc, Decimal(4), Decimal(0), True), (2, "ANN", _at(2) - utc, None, Decimal(4), None, False)], PROVIDER_BETS)
    ledger = _ledger(spark, [(1, _at(1), f"main to {key}", -30), (2, _at(3), f"{key} to main", 8)])
    polls = spark.createDataFrame(
        [(1, 7, 11, _at(1), Decimal(10)), (2, 7, 11, _at(3), Decimal(40)), (3, 7, 11, _at(5), Decimal(46)), (4, 7, 12, _at(5), Decimal(1)), (5, 8, 11, _at(5), Decimal(1))],
        "poll_id long, member_id long, product_id int, polled_at timestamp_ntz, balance decimal(18,2)")
    members = spark.createDataFrame(ANN, MEMBERS)
    found = intervals.poll_to_poll_proof(polls, ledger, bets, tickets, members, catalog).collect()
    # From 1 to 2: bet 3 is paid (2), bet 2 placed (-2); the ticket of 4 leaves and returns; 30 come in.
    assert {(r.from_poll_id, r.to_poll_id): tuple(map(int, r[6:])) for r in found} == {
        (1, 2): (10, 40, 0, 0, 30, 0), (2, 3): (40, 46, 14, 0, -8, 0)}
    assert intervals.poll_to_poll_proof(polls.limit(0), ledger, bets, tickets, members, catalog).isEmpty()
