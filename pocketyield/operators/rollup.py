"""Tumbling-window rollups of per-swap yields, per pool.

One hash aggregation keyed by (pool, window start): partial aggregates are
combined map-side, so only one small row per pool and window per task crosses
the shuffle, and a hot pool is spread over its many windows. The pool's
symbols are constant per pool and travel as grouping keys, which keeps the
aggregation a hash aggregation (no order-dependent ``last``).

A window's yield is the window's total fee over its mean per-swap reserves
(not a mean of per-swap yields). +Infinity is kept when reserves are 0 and
fees positive; 0/0 and missing reserves leave the yield null, and
``complete_windows`` then drops the window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.functions import amounts
from pocketyield.functions.timebuckets import HALF_HOUR, window_start
from pocketyield.sources.schemas import WINDOW_YIELD_COLUMNS

AGGREGATE_COLUMNS = [
    "pool",
    "evt_block_time",
    "symbol0",
    "symbol1",
    "swaps",
    "fee_usd",
    "reserves_usd",
    "low_tick",
    "top_tick",
    "yield_per_dollar",
]


def window_aggregates(swap_yields: DataFrame, width: str = HALF_HOUR, carry: Sequence[str] = ()) -> DataFrame:
    """Every non-empty window of every pool with its aggregates, incomplete ones included.

    ``swap_yields`` needs pool, evt_block_time, symbol0, symbol1, fee_usd,
    reserves_usd, low_tick and top_tick. ``evt_block_time`` of the result is
    the window start. ``carry`` names further per-pool attributes (such as
    token0 or fee) to keep; they are constant per pool, so they ride along as
    grouping keys.
    """
    keyed = swap_yields.withColumn("_start", window_start("evt_block_time", width))
    grouped = keyed.groupBy("pool", "_start", "symbol0", "symbol1", *carry).agg(
        F.count(F.lit(1)).alias("swaps"),
        F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd"),
        F.avg("reserves_usd").alias("reserves_usd"),
        F.min("low_tick").alias("low_tick"),
        F.max("top_tick").alias("top_tick"),
    )
    return grouped.withColumnRenamed("_start", "evt_block_time").withColumn(
        "yield_per_dollar", amounts.window_yield(F.col("fee_usd"), F.col("reserves_usd"))
    ).select(*AGGREGATE_COLUMNS, *carry)


def complete_windows(aggregates: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Windows with no null output column (infinite yields stay), in the window table's columns."""
    return aggregates.dropna(how="any", subset=WINDOW_YIELD_COLUMNS).select(*WINDOW_YIELD_COLUMNS, *carry)


def window_yields(swap_yields: DataFrame, width: str = HALF_HOUR) -> DataFrame:
    """The window yield table: complete windows of ``width`` per pool."""
    return complete_windows(window_aggregates(swap_yields, width))


PARTIAL_KEYS = ["pool", "evt_block_time", "symbol0", "symbol1"]
PARTIAL_COLUMNS = [*PARTIAL_KEYS, "swaps", "fee_usd", "reserves_sum", "reserves_count", "low_tick", "top_tick"]


def window_partials(swap_yields: DataFrame, width: str = HALF_HOUR) -> DataFrame:
    """Window state before it is finished: counts, sums, least and greatest tick per pool and window."""
    keyed = swap_yields.withColumn("_start", window_start("evt_block_time", width))
    grouped = keyed.groupBy("pool", "_start", "symbol0", "symbol1").agg(
        F.count(F.lit(1)).alias("swaps"),
        F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd"),
        F.coalesce(F.sum("reserves_usd"), F.lit(0.0)).alias("reserves_sum"),
        F.count("reserves_usd").alias("reserves_count"),
        F.min("low_tick").alias("low_tick"),
        F.max("top_tick").alias("top_tick"),
    )
    return grouped.withColumnRenamed("_start", "evt_block_time").select(*PARTIAL_COLUMNS)


def finish_partials(partials: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Window aggregates (mean reserves, yield) from window state, with the columns in ``carry``."""
    reserves = F.when(F.col("reserves_count") > 0, F.col("reserves_sum") / F.col("reserves_count"))
    out = partials.withColumn("reserves_usd", reserves)
    return out.withColumn(
        "yield_per_dollar", amounts.window_yield(F.col("fee_usd"), F.col("reserves_usd"))
    ).select(*AGGREGATE_COLUMNS, *carry)
