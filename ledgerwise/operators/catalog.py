"""Product catalog and game-type resolution.

A product's wallet key is its lower-cased name (some names keep their case,
some legacy names carry an alias).  The ledger names wallets by key, the bet
feed names game types, and the game map ties game types to keys.  These
lookups are small by nature, so Spark broadcasts them by their size and
resolving a bet or a ledger entry does not shuffle fact data; larger ones work too.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerwise.config import DEFAULT_RULES, WalletRules
from ledgerwise.functions.frames import DataCheckError, require_unique


def product_catalog(
    products: DataFrame, rules: WalletRules = DEFAULT_RULES, check: bool = True
) -> DataFrame:
    """Products that own or share a wallet, with their wallet key.

    Drops excluded ids; the key is the name unchanged for keep-case names,
    else its lower-case form, then replaced by its alias.  Names are not
    trimmed.  Two products with one key make the job fail.
    """
    name = F.col("name")
    lowered = F.when(name.isin(*rules.keep_case_names), name).otherwise(F.lower(name))
    if rules.key_aliases:
        aliases = F.create_map(*[F.lit(x) for pair in rules.key_aliases for x in pair])
        key = F.coalesce(F.try_element_at(aliases, lowered), lowered)
    else:
        key = lowered
    catalog = products.filter(~F.col("product_id").isin(*rules.excluded_products)).select(
        "product_id", "name", key.alias("wallet_key")
    )
    if check:
        require_unique(catalog, ["wallet_key"], "two catalog products share one wallet key")
    return catalog


def wallet_owner(product_id: str | Column = "product_id", rules: WalletRules = DEFAULT_RULES) -> Column:
    """Product whose wallet receives this product's activity."""
    pid = F.col(product_id) if isinstance(product_id, str) else product_id
    if not rules.shared_wallets:
        return pid
    shares = F.create_map(*[F.lit(x) for pair in rules.shared_wallets for x in pair])
    return F.coalesce(F.try_element_at(shares, pid), pid)


def game_product_map(
    game_map: DataFrame, catalog: DataFrame, rules: WalletRules = DEFAULT_RULES, check: bool = True
) -> DataFrame:
    """One row per game type with its wallet key and the catalog product holding that key.

    Explicit game map rows win.  A catalog product whose key has no game map
    entry registers its own name as a game type.  A game type listed under
    two keys makes the job fail.  ``product_id`` is null for keys no catalog
    product holds (such as keys of excluded products).
    """
    explicit = game_map.select("game_type", "wallet_key").dropDuplicates()
    if check:
        require_unique(explicit, ["game_type"], "a game type is listed under two wallet keys")
    registered = (
        catalog.join(explicit.select("wallet_key").distinct(), "wallet_key", "left_anti")
        .select(F.col("name").alias("game_type"), "wallet_key")
        .join(explicit.select("game_type"), "game_type", "left_anti")
    )
    keys = catalog.select("wallet_key", "product_id")
    return explicit.unionByName(registered).join(keys, "wallet_key", "left").select(
        "game_type", "wallet_key", "product_id"
    )


@dataclass
class Catalog:
    """Checked catalog lookups."""

    products: DataFrame  # product_id, name, wallet_key
    games: DataFrame  # game_type, wallet_key, product_id
    owning: DataFrame  # product_id of every wallet-owning product
    rules: WalletRules

    @classmethod
    def build(
        cls, products: DataFrame, game_map: DataFrame, rules: WalletRules = DEFAULT_RULES
    ) -> Catalog:
        catalog = product_catalog(products, rules)
        games = game_product_map(game_map, catalog, rules)
        owning = catalog.filter(~F.col("product_id").isin(*rules.shared_sources)).select("product_id")
        if owning.isEmpty():
            raise DataCheckError("the catalog has no wallet-owning product")
        return cls(catalog, games, owning, rules)

    def owner(self, product_id: str | Column = "product_id") -> Column:
        return wallet_owner(product_id, self.rules)

    def owning_products(self) -> Column:
        """Wallet-owning product ids (catalog minus shared products) as one array, a scalar subquery."""
        return self.owning.agg(F.sort_array(F.collect_list("product_id"))).scalar()

    def owned(self, df: DataFrame) -> DataFrame:
        """Rows whose product owns a wallet: in the catalog and not sharing another's."""
        return df.join(self.owning, "product_id", "left_semi").select(*df.columns)

    def resolve_games(self, df: DataFrame, game_col: str = "game_type") -> DataFrame:
        """Add ``product_id`` of the wallet a game type's activity lands in (null if unresolved)."""
        games = self.games.select(
            F.col("game_type").alias("_game"), F.col("product_id").alias("_game_product")
        )
        return (
            df.join(games, F.col(game_col) == F.col("_game"), "left")
            .withColumn("product_id", self.owner("_game_product"))
            .drop("_game", "_game_product")
        )

    def resolve_keys(self, df: DataFrame, key_col: str, out: str = "product_id") -> DataFrame:
        """Add the catalog product holding a wallet key (null if none), before share remapping."""
        keys = self.products.select(
            F.col("wallet_key").alias("_catalog_key"), F.col("product_id").alias(out)
        )
        return df.join(keys, F.col(key_col) == F.col("_catalog_key"), "left").drop("_catalog_key")

    def with_wallet_key(self, df: DataFrame) -> DataFrame:
        """Add ``wallet_key`` of each row's product (null outside the catalog)."""
        keys = self.products.select(
            F.col("product_id").alias("_kp"), F.col("wallet_key")
        )
        return df.join(keys, F.col("product_id") == F.col("_kp"), "left").drop("_kp")
