"""Backtest of rebalancing strategies: always narrow, always wide, or wide while yield and price trend upwards.

Whether a strategy moves at the end of a window depends on the range it holds,
and so on every move before. That part reads only the pool's windows, whose
number the calendar bounds, and steps through them pool by pool. The swaps
never pass through it: their fees are summed per pool, window and tick range
first, and joined to the held ranges afterwards.

The yardstick for all of them is the choice that knew every yield beforehand.
It too is found in time order, from one row per window and tick range.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.functions import amounts
from pocketyield.functions.timebuckets import epoch_seconds, window_start
from pocketyield.functions.ticks import TICK_BASE
from pocketyield.operators import analytics, rollup

NARROW, WIDE = 1, 10  # tick spacings on each side of a window's ticks
STRATEGIES = ("narrow", "wide", "momentum")
MOVE_COST = 0.0005  # dollars for each dollar moved into a range
# Constant per pool, or per pool and day, and so within a window.
VALUE_COLUMNS = ["tickSpacing", "decimals0", "decimals1", "token0_price", "token1_price"]
_HELD = "pool string, evt_block_time timestamp_ntz, strategy string, low long, top long, liquidity double, moved boolean, worth double"


def range_windows(swap_yields: DataFrame) -> DataFrame:
    """Window state per pool, window and tick range, with the fees that one unit of liquidity earned there."""
    keys = ["pool", "symbol0", "symbol1", "low_tick", "top_tick", *VALUE_COLUMNS]
    rate = F.when(F.col("liquidity") > 0, F.col("fee_usd") / F.col("liquidity"))
    return swap_yields.groupBy(window_start("evt_block_time").alias("start"), *keys).agg(
        F.count(F.lit(1)).alias("swaps"),
        F.sum("fee_usd").alias("fee_usd"),
        F.sum("reserves_usd").alias("reserves_sum"),
        F.count("reserves_usd").alias("reserves_count"),
        F.coalesce(F.sum(rate), F.lit(0.0)).alias("fee_rate"),
    ).withColumnRenamed("start", "evt_block_time")


def momentum_windows(by_range: DataFrame) -> DataFrame:
    """The windows of ``yield_momentum`` with their ticks and what it takes to value a position in them."""
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).alias(name)
    state = by_range.groupBy(*rollup.PARTIAL_KEYS, *VALUE_COLUMNS).agg(
        *map(total, ["swaps", "fee_usd", "reserves_sum", "reserves_count"]),
        F.min("low_tick").alias("low_tick"),
        F.max("top_tick").alias("top_tick"),
    )
    windows = rollup.complete_windows(rollup.finish_partials(state, VALUE_COLUMNS), VALUE_COLUMNS)
    return analytics.yield_momentum(windows, carry=["low_tick", "top_tick", *VALUE_COLUMNS])


def unit_worth(low: int, top: int, tick: float, window) -> float:
    """USD value, in a window, of one unit of liquidity from ``low`` to ``top`` while the price is at ``tick``."""
    ra, rb = TICK_BASE ** (low / 2), TICK_BASE ** (top / 2)
    r = TICK_BASE ** (min(max(tick, low), top) / 2)
    amount0 = (rb - r) / (rb * r) / 10.0**window.decimals0
    amount1 = (r - ra) / 10.0**window.decimals1
    return amount0 * window.token0_price + amount1 * window.token1_price


def held_ranges(windows: pd.DataFrame, narrow: int = NARROW, wide: int = WIDE) -> pd.DataFrame:
    """What each strategy holds during and after every window of one pool.

    ``low``, ``top`` and ``liquidity`` describe the position that earns during
    the window (null in the first one); ``moved`` says whether all money moves
    at its end, and ``worth`` is the position's value then.
    """
    rows = list(windows.sort_values("evt_block_time").itertuples(index=False))
    out = []
    for strategy in STRATEGIES:
        low = top = liquidity = None
        for w in rows:
            worth = 1.0 if low is None else liquidity * unit_worth(low, top, w.mid_tick, w)
            moved = low is None or not low <= w.mid_tick <= top
            out.append((w.pool, w.evt_block_time, strategy, low, top, liquidity, moved, worth))
            if moved:
                upward = w.yield_trend > 0 and w.tick_trend > 0
                steps = wide if strategy == "wide" or (strategy == "momentum" and upward) else narrow
                low, top = w.low_tick - steps * w.tickSpacing, w.top_tick + steps * w.tickSpacing
                unit = unit_worth(low, top, w.mid_tick, w)
                liquidity = worth / unit if unit > 0 else 0.0
    columns = ["pool", "evt_block_time", "strategy", "low", "top", "liquidity", "moved", "worth"]
    return pd.DataFrame(out, columns=columns).astype({"low": "Int64", "top": "Int64", "liquidity": "float64"})


def rebalancing_backtest(swap_yields: DataFrame, narrow: int = NARROW, wide: int = WIDE) -> DataFrame:
    """Per pool and strategy: moves, fees earned and what is left of one dollar.

    Strategies act at the end of every window of ``yield_momentum``. A position
    earns, in each later one of these windows, from the swaps with liquidity
    whose tick range lies within its own, in proportion to its share of the
    liquidity; fees are kept aside.
    """
    by_range = range_windows(swap_yields).checkpoint()
    held = (
        momentum_windows(by_range)
        .groupBy("pool")
        .applyInPandas(lambda windows: held_ranges(windows, narrow, wide), _HELD)
        .checkpoint()
    )
    rates = by_range.groupBy("pool", "evt_block_time", "low_tick", "top_tick").agg(F.sum("fee_rate").alias("fee_rate"))
    within = (F.col("low_tick") >= F.col("low")) & (F.col("top_tick") <= F.col("top"))
    earned = (
        held.where(F.col("low").isNotNull())
        .join(rates, ["pool", "evt_block_time"])
        .where(within)
        .groupBy("pool", "strategy")
        .agg(F.sum(F.col("liquidity") * F.col("fee_rate")).alias("earned_usd"))
    )
    results = held.groupBy("pool", "strategy").agg(
        F.count_if("moved").alias("moves"), F.max_by("worth", "evt_block_time").alias("left_usd")
    )
    return results.join(earned, ["pool", "strategy"], "left").select(
        "pool", "strategy", "moves", F.coalesce("earned_usd", F.lit(0.0)).alias("earned_usd"), "left_usd"
    )


def window_range_yields(swap_yields: DataFrame) -> DataFrame:
    """Yield per dollar of each pool, 30-minute window and tick range; null where it can't be worked out."""
    keys = ["pool", "low_tick", "top_tick"]
    grouped = swap_yields.groupBy(*keys, window_start("evt_block_time").alias("start")).agg(
        F.sum("fee_usd").alias("fee_usd"), F.avg("reserves_usd").alias("reserves_usd")
    )
    rate = amounts.safe_ratio(F.col("fee_usd"), F.col("reserves_usd"))
    rated = F.col("low_tick").isNotNull() & amounts.is_finite(rate)
    return grouped.select(*keys, epoch_seconds("start").alias("start"), F.when(rated, rate).alias("yield_per_dollar"))


def best_choice(windows: Iterable[Iterable[tuple[object, float]]], cost: float) -> tuple[int, float]:
    """Moves and earnings of one dollar that earns most after costs, given each window's (range, yield) pairs.

    Leaving is free, so the best result so far can always be kept in cash. A
    range without a yield in a window changes nothing for those who hold it,
    and entering it later is never worse: only ranges with a yield need a look.
    """
    after_costs = lambda choice: (choice[1] - choice[0] * cost, -choice[0])
    best, holding = (0, 0.0), {}
    for window in windows:
        moves, earned = best
        entered = (moves + 1, earned)
        for place, rate in window:
            moves, earned = max(holding.get(place, entered), entered, key=after_costs)
            holding[place] = (moves, earned + rate)
            best = max(best, holding[place], key=after_costs)
    return best


def hindsight_rebalancing(swap_yields: DataFrame, cost: float = MOVE_COST) -> DataFrame:
    """Per pool: what one dollar earns if each window's yields are known beforehand and a move costs ``cost``.

    A task reads a pool's windows as a stream in time order and remembers one
    result for each tick range, however long the history is.
    """

    def choices(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for pool, history in groupby(rows, key=lambda row: row.pool):
            windows = groupby(history, key=lambda row: row.start)
            rated = ([((r.low_tick, r.top_tick), r.yield_per_dollar) for r in w if r.yield_per_dollar == r.yield_per_dollar] for _, w in windows)
            moves, earned = best_choice(rated, cost)
            yield pd.DataFrame({"pool": [pool], "moves": [moves], "earned": [earned], "net_earned": [earned - moves * cost]})

    ordered = window_range_yields(swap_yields).repartition("pool").sortWithinPartitions("pool", "start", "low_tick", "top_tick")
    return ordered.mapInPandas(choices, "pool string, moves long, earned double, net_earned double")
