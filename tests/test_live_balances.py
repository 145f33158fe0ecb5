"""Live balances on made-up events: late ones, replays and repeated deliveries."""

import datetime as dt
from decimal import Decimal

from ledgerwise.functions.frames import NO_HINTS
from ledgerwise.operators.catalog import Catalog
from ledgerwise.schemas import BETS, LEDGER, MEMBERS
from ledgerwise.sources.tables import load_tables
from ledgerwise.streaming.live_balances import live_balances, process_batch

SINCE, UNTIL = dt.datetime(2026, 3, 10), dt.datetime(2026, 4, 1)


def _at(day, hour):
    return dt.datetime(2026, 3, day, hour)


def test_late_and_repeated_events(spark, data_dir, tmp_path):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    catalog = Catalog.build(tables.products, tables.game_map)
    game, key = catalog.games.filter("product_id = 11").select("game_type", "wallet_key").first()
    members = spark.createDataFrame([(7, "ann", None), (8, "bob", None)], MEMBERS)
    polled = dt.datetime(2026, 3, 5)
    wallets = spark.createDataFrame(
        [(7, 11, polled, Decimal(10)), (8, 11, polled, Decimal(-3))],
        "member_id long, product_id int, polled_at timestamp_ntz, opening decimal(18,2)")

    def batch(bets=(), entries=()):
        left = spark.createDataFrame([(i, "ann", game, placed, paid, Decimal(5), Decimal(net)) for i, placed, paid, net in bets], BETS)
        right = spark.createDataFrame([(i, 7, at, f"main to {key}", Decimal(a), None, None, None) for i, at, a in entries], LEDGER)
        return left.unionByName(right, allowMissingColumns=True)

    def after(batch_id, rows):
        process_batch(rows, batch_id, wallets, members, catalog, str(tmp_path), SINCE, UNTIL, NO_HINTS)
        found = {r.member_id: (int(r.balance), r.last_event_at, r.first_negative_at)
                 for r in live_balances(spark, wallets, catalog, str(tmp_path)).collect()}
        assert found.pop(8) == (-3, None, None)
        return found[7]

    assert live_balances(spark, wallets, catalog, str(tmp_path)).filter("balance <> opening").isEmpty()
    lost = batch([(1, _at(12, 1), _at(12, 2), -8), (2, _at(12, 1), _at(12, 3), -9), (3, _at(12, 1), _at(12, 4), 20)])
    assert after(0, lost) == (13, _at(12, 4), _at(12, 3))
    assert after(0, lost) == after(1, lost) == after(2, batch()) == (13, _at(12, 4), _at(12, 3))
    # An earlier loss arrives late: the balance falls below zero one bet sooner.
    assert after(3, batch([(4, _at(10, 1), _at(11, 0), -4)])) == (9, _at(12, 4), _at(12, 2))
    # So does money from before, which covers all losses.
    assert after(4, batch(entries=[(9, _at(10, 0), -50), (10, dt.datetime(2026, 4, 1), -50)])) == (59, _at(12, 4), None)
    # A stake placed before the poll comes back with the result.
    assert after(5, batch([(5, dt.datetime(2026, 3, 4), _at(20, 0), 1)])) == (65, _at(20, 0), None)
