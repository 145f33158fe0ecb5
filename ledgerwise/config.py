"""Business rules that decide how wallets, products and ledger entries relate.

The defaults describe the operator whose tables ship with this repository:
which products are retired, how product names turn into wallet keys, which
product shares another's wallet, and which ledger entry types count as
deposits, withdrawals and bonuses.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class WalletRules:
    # Product ids whose wallets are retired; their activity never resolves.
    excluded_products: tuple[int, ...] = (4, 8, 10, 15, 21)
    # Product names used as wallet keys without lower-casing.
    keep_case_names: tuple[str, ...] = ("QZ",)
    # Legacy wallet keys: lower-cased product name -> key used by the ledger and game map.
    key_aliases: tuple[tuple[str, str], ...] = (
        ("casino99", "grandhall"),
        ("luckykeno8", "keno8"),
    )
    # (product, owner): the first product's activity lands in the owner's wallet.
    shared_wallets: tuple[tuple[int, int], ...] = ((12, 11),)
    # Product whose provider keeps its own ticket table, and that table's clock
    # offset to local time in hours (provider time is UTC, local time UTC+8).
    refund_product: int = 11
    provider_offset_hours: int = 8
    # Lower-cased ledger entry types counted by the discrepancy report.
    deposit_types: tuple[str, ...] = ("thirdpayment", "payment-adjustment", "payment to deposit")
    withdrawal_types: tuple[str, ...] = ("payment-withdrawal", "payment-adjustment")
    bonus_types: tuple[str, ...] = ("affiliatewallettrans", "payment-batchadjuest")
    # Upper bound on rows of a member-sized table before it may be broadcast;
    # larger ones take a shuffle join instead.
    max_broadcast_rows: int = 2_000_000
    # A (player, product) pair with more bets than this is spread over
    # ``salt_buckets`` join partitions when its wallet side cannot be broadcast.
    hot_key_rows: int = 1_000_000
    salt_buckets: int = 64
    # Time granularity that splits one key's ordered history into independent
    # chunks, so a very active member never lands in a single task.
    scan_chunk: str = "hour"
    # A (key, chunk) bucket above this many rows is cut into ``scan_fine_chunk`` buckets.
    max_chunk_rows: int = 1_000_000
    scan_fine_chunk: str = "second"

    @property
    def shared_sources(self) -> tuple[int, ...]:
        return tuple(src for src, _ in self.shared_wallets)


DEFAULT_RULES = WalletRules()
