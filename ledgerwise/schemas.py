"""Explicit schemas of the input tables and of the tables the jobs write."""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


PRODUCTS = _schema(("product_id", T.IntegerType()), ("name", T.StringType()))
GAME_MAP = _schema(("wallet_key", T.StringType()), ("game_type", T.StringType()))
MEMBERS = _schema(
    ("member_id", T.LongType()), ("member_name", T.StringType()), ("registered_at", TS)
)
WALLET_POLLS = _schema(
    ("poll_id", T.LongType()),
    ("member_id", T.LongType()),
    ("product_id", T.IntegerType()),
    ("polled_at", TS),
    ("updated_at", TS),
    ("balance", MONEY),
)
CORRECTIONS = _schema(
    ("correction_id", T.LongType()),
    ("member_id", T.LongType()),
    ("product_id", T.IntegerType()),
    ("mode", T.StringType()),
    ("amount", MONEY),
)
LEDGER = _schema(
    ("entry_id", T.LongType()),
    ("member_id", T.LongType()),
    ("posted_at", TS),
    ("entry_type", T.StringType()),
    ("amount", MONEY),
    ("balance_before", MONEY),
    ("balance_after", MONEY),
    ("note", T.StringType()),
)
BETS = _schema(
    ("bet_id", T.LongType()),
    ("player_name", T.StringType()),
    ("game_type", T.StringType()),
    ("bet_at", TS),
    ("paid_at", TS),
    ("stake", MONEY),
    ("net", MONEY),
)
PROVIDER_BETS = _schema(
    ("ticket_id", T.LongType()),
    ("player_name", T.StringType()),
    ("bet_at", TS),
    ("paid_at", TS),
    ("stake", MONEY),
    ("net", MONEY),
    ("is_settled", T.BooleanType()),
)
DAILY_SUMMARY = _schema(
    ("business_date", T.DateType()),
    ("member_id", T.LongType()),
    ("game_type", T.StringType()),
    ("house_revenue", MONEY),
)

INPUTS: dict[str, T.StructType] = {
    "products": PRODUCTS,
    "game_map": GAME_MAP,
    "members": MEMBERS,
    "wallet_polls": WALLET_POLLS,
    "wallet_repolls": WALLET_POLLS,
    "corrections": CORRECTIONS,
    "ledger": LEDGER,
    "bets": BETS,
    "provider_bets": PROVIDER_BETS,
    "daily_summary": DAILY_SUMMARY,
}

SNAPSHOT = _schema(
    ("business_date", T.DateType()),
    ("member_id", T.LongType()),
    ("product_id", T.IntegerType()),
    ("wallet_key", T.StringType()),
    ("polled_at", TS),
    ("opening", MONEY),
    ("delta", MONEY),
    ("closing", MONEY),
    ("as_of", TS),
)
SNAPSHOT_COLUMNS = SNAPSHOT.fieldNames()

REPORT = _schema(
    ("member_id", T.LongType()),
    ("member_name", T.StringType()),
    ("deposit", MONEY),
    ("withdrawal", MONEY),
    ("bonus", MONEY),
    ("local_total", MONEY),
    ("house_win", MONEY),
    ("central_opening", MONEY),
    ("net_deposit", MONEY),
    ("discrepancy", MONEY),
    ("business_date", T.DateType()),
)
REPORT_COLUMNS = REPORT.fieldNames()
