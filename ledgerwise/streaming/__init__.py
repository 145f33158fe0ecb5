"""Keeping daily snapshots current while ledger and summary files arrive."""
