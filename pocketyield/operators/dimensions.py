"""Pool, token and price dimensions in canonical form.

Addresses are trimmed and lower-cased once here, so every later join is a plain
equality on strings. Pool and token keys are unique in the sources (a
documented precondition: duplicates would multiply swaps, and they are not
silently dropped).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.functions.addresses import canonical, pair_label

POOL_COLUMNS = ["pool", "token0", "token1", "fee", "tickSpacing"]
POOL_TOKEN_COLUMNS = [*POOL_COLUMNS, "symbol0", "decimals0", "symbol1", "decimals1", "pair"]


def normalize_pools(pool_created: DataFrame) -> DataFrame:
    """One row per created pool: canonical pool, token0, token1 addresses, fee tier and tick spacing."""
    return pool_created.select(
        canonical("pool").alias("pool"),
        canonical("token0").alias("token0"),
        canonical("token1").alias("token1"),
        F.col("fee"),
        F.col("tickSpacing"),
    )


def normalize_tokens(erc20_tokens: DataFrame) -> DataFrame:
    """Token metadata keyed by canonical address: symbol exactly as registered, decimals."""
    return erc20_tokens.select(
        canonical("contract_address").alias("token"), F.col("symbol"), F.col("decimals")
    )


def daily_prices(token_prices_daily: DataFrame) -> DataFrame:
    """USD price per canonical token address and UTC day."""
    return token_prices_daily.select(
        canonical("contract_address").alias("token"), F.col("day"), F.col("price")
    )


def pool_token_metadata(pool_created: DataFrame, erc20_tokens: DataFrame) -> DataFrame:
    """Pools with both tokens' symbols and decimals and the pair label (null when a token is unknown).

    Both inputs are small dimensions; Spark's planner picks the join from
    their size statistics.
    """
    pools = normalize_pools(pool_created)
    tokens = normalize_tokens(erc20_tokens)
    t0 = tokens.select(
        F.col("token").alias("token0"), F.col("symbol").alias("symbol0"), F.col("decimals").alias("decimals0")
    )
    t1 = tokens.select(
        F.col("token").alias("token1"), F.col("symbol").alias("symbol1"), F.col("decimals").alias("decimals1")
    )
    joined = pools.join(t0, "token0", "left").join(t1, "token1", "left")
    return joined.withColumn("pair", pair_label("symbol0", "symbol1")).select(*POOL_TOKEN_COLUMNS)


def known_pools(pool_created: DataFrame, erc20_tokens: DataFrame) -> DataFrame:
    """Pools whose two tokens both have decimals: the only pools whose swaps can be valued."""
    meta = pool_token_metadata(pool_created, erc20_tokens)
    return meta.where(F.col("decimals0").isNotNull() & F.col("decimals1").isNotNull())


def tracked_pool_list(tracked_pools: DataFrame) -> DataFrame:
    """The hand-kept pool list as distinct canonical addresses in column ``pool``."""
    return (
        tracked_pools.select(canonical("pool_address").alias("pool"))
        .where(F.col("pool").isNotNull())
        .distinct()
    )
