"""Composed jobs: bootstrap, daily roll-forward, backfill, report and audits."""
