"""ledgerwise: wallet reconciliation and ledger analytics on Apache Spark.

An online gaming operator keeps one central wallet per member (the ledger)
and one local wallet per game product.  Local balances are polled once, each
at its own instant.  This package rebuilds every member's per-product balance
at a common cutoff, rolls balances forward day by day (in batch, as a
backfill or as a stream), ranks members by the gap between net deposits and
house winnings, and audits the data for negative wallets, broken ledger
chains and repeated payouts.

Every job is a composition of DataFrame transformations; money stays exact
``decimal(18,2)`` throughout.
"""

from ledgerwise.config import WalletRules

__all__ = ["WalletRules"]
