"""Dashboard data: latest windows, per-pair histories and chart series.

The pair views filter the small pool dimension by symbol before anything
touches the swap feed, so only the pair's pools flow through the fact-side
join. Orders that are part of a result (chart series) are global sorts with
range partitioning, never a collect.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions.addresses import matches_pair, pair_label
from pocketyield.operators import dimensions
from pocketyield.sources.schemas import WINDOW_YIELD_COLUMNS
from pocketyield.sources.tables import SwapTables

DEFAULT_PAIR = ("WNAT", "USDQ")
SERIES_ORDER = ["evt_block_time", "evt_tx_hash", "evt_index"]
PAIR_SWAP_COLUMNS = [
    "evt_tx_hash",
    "evt_index",
    "pool",
    "evt_block_time",
    "symbol0",
    "symbol1",
    "tick",
    "low_tick",
    "top_tick",
    "liquidity",
    "token0_reserve_usd",
    "token1_reserve_usd",
    "fee0_usd",
    "fee1_usd",
    "fee_usd",
    "yield_per_dollar",
    "pair",
]


def latest_snapshot(windows: DataFrame) -> DataFrame:
    """Newest window of every pool, with the pair label; pools' latest windows may differ in time."""
    newest = Window.partitionBy("pool").orderBy(F.col("evt_block_time").desc())
    return (
        windows.withColumn("_rank", F.row_number().over(newest))
        .where(F.col("_rank") == 1)
        .select(*WINDOW_YIELD_COLUMNS, pair_label("symbol0", "symbol1").alias("pair"))
    )


def pair_pools(tables: SwapTables, symbol_a: str, symbol_b: str) -> DataFrame:
    """Pools (all fee tiers) whose registered symbols are the two given ones, in either order."""
    meta = dimensions.pool_token_metadata(tables.pool_created, tables.erc20_tokens)
    return meta.where(matches_pair(symbol_a, symbol_b)).select("pool")


def pair_windows(windows: DataFrame) -> DataFrame:
    """Window rows (already restricted to a pair's pools) with the pair label."""
    return windows.select(*WINDOW_YIELD_COLUMNS, pair_label("symbol0", "symbol1").alias("pair"))


def pair_swaps(swap_yields: DataFrame) -> DataFrame:
    """Swap rows (already restricted to a pair's pools) with total USD fee and the pair label."""
    return swap_yields.withColumns(
        {"fee_usd": F.col("fee0_usd") + F.col("fee1_usd"), "pair": pair_label("symbol0", "symbol1")}
    ).select(*PAIR_SWAP_COLUMNS)


def swap_fee_series(swap_yields: DataFrame) -> DataFrame:
    """USD fee of every swap, in time order (the order is part of the result)."""
    return swap_yields.select("evt_tx_hash", "evt_index", "pool", "evt_block_time", "fee_usd").orderBy(
        *SERIES_ORDER
    )


def sampled_swap_fee_series(swap_yields: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Bernoulli sample of the fee series: each swap kept independently with probability ``fraction``.

    Sampling happens before the sort, so only the sample is ordered.
    """
    sample = swap_yields.select("evt_tx_hash", "evt_index", "pool", "evt_block_time", "fee_usd").sample(
        withReplacement=False, fraction=fraction, seed=seed
    )
    return sample.orderBy(*SERIES_ORDER)


def window_metric_series(windows: DataFrame) -> DataFrame:
    """Long form of the window table: one row per window and metric (fee, reserves, yield)."""
    long = windows.unpivot(
        ["pool", "evt_block_time"], ["fee_usd", "reserves_usd", "yield_per_dollar"], "metric", "value"
    )
    return long.orderBy("pool", "evt_block_time", "metric")
