"""Comparisons of balances and feeds against plain SQL over the same tables."""

import pytest

from ledgerwise.operators.catalog import Catalog
from ledgerwise.sources.tables import load_tables


def test_wallets_of_excluded_and_sharing_products_are_left_out(spark, data_dir):
    tables = load_tables(spark, f"{data_dir}/sf0.001")
    catalog = Catalog.build(tables.products, tables.game_map)
    wallets = spark.createDataFrame([(1, p) for p in (4, 11, 12, 21)], "member_id long, product_id int")
    assert [tuple(r) for r in catalog.owned(wallets).collect()] == [(1, 11)]
