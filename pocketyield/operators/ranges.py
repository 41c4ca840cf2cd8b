"""Liquidity pockets: which tick ranges of a pool paid the most per dollar,
and how wide a range would have paid best.

Aggregations are keyed by (pool, low_tick, top_tick) or (pool, day, width),
so a busy pool spreads over its many keys; per-pool rankings then run over
the small range table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions import amounts, ticks
from pocketyield.functions.timebuckets import epoch_seconds, utc_day
from pocketyield.operators.joins import lookup_join

RANGE_COLUMNS = ["pool", "low_tick", "top_tick", "swaps", "fee_usd", "reserves_usd", "yield_per_dollar"]


def range_yields(swap_yields: DataFrame) -> DataFrame:
    """Yield per dollar of each pool and tick range over the whole period; non-finite yields left out."""
    grouped = (
        swap_yields.where(F.col("low_tick").isNotNull())
        .groupBy("pool", "low_tick", "top_tick")
        .agg(
            F.count(F.lit(1)).alias("swaps"),
            F.sum("fee_usd").alias("fee_usd"),
            F.avg("reserves_usd").alias("reserves_usd"),
        )
    )
    rated = grouped.withColumn("yield_per_dollar", amounts.safe_ratio(F.col("fee_usd"), F.col("reserves_usd")))
    return rated.where(amounts.is_finite(F.col("yield_per_dollar"))).select(*RANGE_COLUMNS)


def above_average_ranges(ranges: DataFrame) -> DataFrame:
    """Ranges whose yield is strictly above the plain mean of their pool's range yields."""
    by_pool = Window.partitionBy("pool")
    with_mean = ranges.withColumn("pool_mean_yield", F.avg("yield_per_dollar").over(by_pool))
    return with_mean.where(F.col("yield_per_dollar") > F.col("pool_mean_yield")).select(
        *RANGE_COLUMNS, "pool_mean_yield"
    )


def top_ranges(ranges: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best ranges of every pool by yield (ties to the lower ``low_tick``), ranked from 1."""
    best = Window.partitionBy("pool").orderBy(F.col("yield_per_dollar").desc(), F.col("low_tick").asc())
    ranked = ranges.withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= k).select(*RANGE_COLUMNS, "rank")


def tick_liquidity_profile(swap_yields: DataFrame) -> DataFrame:
    """Swaps and active liquidity per pool and tick range, with first and last swap times."""
    return (
        swap_yields.where(F.col("low_tick").isNotNull())
        .groupBy("pool", "low_tick", "top_tick")
        .agg(
            F.count(F.lit(1)).alias("swaps"),
            F.avg("liquidity").alias("mean_liquidity"),
            F.min("liquidity").alias("min_liquidity"),
            F.max("liquidity").alias("max_liquidity"),
            F.min("evt_block_time").alias("first_seen"),
            F.max("evt_block_time").alias("last_seen"),
        )
    )


BACKTEST_WIDTHS = (0, 1, 2, 5, 10)


def swap_order() -> Column:
    """A swap's place in time, by block time and log index: one number, with 19 digits for any log index."""
    second = epoch_seconds("evt_block_time").cast("decimal(18,0)")
    return second * F.lit("1" + "0" * 19).cast("decimal(20,0)") + F.col("evt_index").cast("decimal(19,0)")


def opening_ticks(swap_yields: DataFrame) -> DataFrame:
    """Per pool and UTC day: the tick after the day's first swap, with the pool's spacing, decimals and prices.

    The first swap is the least (block time, log index); packing both into one
    number keeps the aggregation a hash aggregation with partial combining.
    """
    return (
        swap_yields.where(F.col("tick").isNotNull())
        .withColumns({"day": utc_day("evt_block_time"), "_order": swap_order()})
        .groupBy("pool", "day", "tickSpacing", "decimals0", "decimals1", "token0_price", "token1_price")
        .agg(F.min_by("tick", "_order").alias("open_tick"), F.min("_order").alias("opened"))
    )


def range_width_backtest(swap_yields: DataFrame, widths: tuple[int, ...] = BACKTEST_WIDTHS) -> DataFrame:
    """Fee a one-dollar position would have earned per pool, day and range width.

    The position of width ``k`` covers the spacing bucket holding the day's
    opening tick plus ``k`` buckets on each side, ``[lo, hi)``. Its liquidity
    per dollar comes from the token amounts one unit of liquidity holds in
    that range at the opening price and the day's USD prices. Every later swap
    of the day whose tick lies in ``[lo, hi)`` pays the position
    ``fee_usd * position liquidity / active liquidity`` (a small position
    beside the reported active liquidity). Days without both prices or with a
    non-positive position value are left out.
    """
    s, open_low = F.col("tickSpacing"), F.col("open_low")
    opens = opening_ticks(swap_yields).withColumn("open_low", ticks.low_tick(F.col("open_tick"), s, "floor"))
    swaps = swap_yields.select(
        "evt_tx_hash", "evt_index", "pool", utc_day("evt_block_time").alias("day"), "tick", "liquidity", "fee_usd",
        swap_order().alias("_order"),
    )
    # The position opens after the day's first swap, which therefore pays it nothing.
    later = lookup_join(swaps, opens, ["pool", "day"], "inner").withColumn("_later", F.col("_order") > F.col("opened"))
    low, high = (lambda k: open_low - k * s), (lambda k: open_low + (k + 1) * s)
    totals = []
    for k in widths:
        in_range = F.col("_later") & (F.col("tick") >= low(k)) & (F.col("tick") < high(k))
        fees = F.sum(F.when(in_range & (F.col("liquidity") > 0), F.col("fee_usd") / F.col("liquidity")))
        totals += [F.count_if(in_range).alias(f"_swaps_{k}"), F.coalesce(fees, F.lit(0.0)).alias(f"_fees_{k}")]
    # One row per pool and day, whose opening values are constant, then one per width.
    daily = later.groupBy("pool", "day", *[c for c in opens.columns if c not in ("pool", "day", "opened")]).agg(*totals)
    of_width = lambda k: F.struct(
        F.lit(k).alias("width"),
        low(k).alias("low_tick"),
        high(k).alias("top_tick"),
        F.col(f"_swaps_{k}").alias("swaps_in_range"),
        F.col(f"_fees_{k}").alias("fees"),
    )
    placed = daily.withColumn("_at", F.explode(F.array(*[of_width(k) for k in widths]))).select("*", "_at.*")
    r = ticks.sqrt_price(F.col("open_tick"))
    ra, rb = ticks.sqrt_price(F.col("low_tick")), ticks.sqrt_price(F.col("top_tick"))
    one = F.lit(1.0)
    value = ticks.token0_reserve(one, r, rb, F.col("decimals0")) * F.col("token0_price") + ticks.token1_reserve(
        one, r, ra, F.col("decimals1")
    ) * F.col("token1_price")
    return placed.withColumn("_value", value).where(F.col("_value") > 0).select(
        "pool", "day", "width", "low_tick", "top_tick", "swaps_in_range", (F.col("fees") / F.col("_value")).alias("fee_per_dollar")
    )
