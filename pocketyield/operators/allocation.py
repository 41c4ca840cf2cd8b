"""Splitting a budget over tick ranges, where every dollar added dilutes the yield.

A deposit ``x`` in a range with fees ``f`` and reserves ``r`` earns
``f * x / (r + x)``. In the best split all funded ranges have the same marginal
return, so with one common level ``m`` every deposit is ``m * sqrt(f * r) - r``
where that is positive, and nothing elsewhere. The level at which the deposits
add up to the budget is found by repeated sums over all ranges, each a small
distributed aggregation; no task ever sees the ranges in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pocketyield.functions import amounts

BUDGET = 1_000_000.0
ALLOCATION_COLUMNS = ["pool", "low_tick", "top_tick", "fee_usd", "reserves_usd", "deposit_usd", "earned_usd"]


def _deposit(level: float) -> Column:
    return F.lit(level) * F.sqrt("fee_usd") * F.sqrt("reserves_usd") - F.col("reserves_usd")


def funding_level(ranges: DataFrame, budget: float) -> float | None:
    """The level at which deposits add up to ``budget``; None without ranges.

    Starting with all ranges funded, each step works out the level that the
    funded ones need and drops those that would then get nothing. The level
    only falls, and fast: the steps are Newton's on a convex sum. They end when
    no range drops out.
    """
    level, funded = float("inf"), None
    while True:
        kept = ranges if funded is None else ranges.where(_deposit(level) > 0)
        count, reserves, weight = kept.agg(
            F.count(F.lit(1)), F.sum("reserves_usd"), F.sum(F.sqrt("fee_usd") * F.sqrt("reserves_usd"))
        ).first()
        if not count:
            return None
        if funded is not None and count >= funded:
            return level
        level, funded = (budget + reserves) / weight, count


def allocate_liquidity(ranges: DataFrame, budget: float = BUDGET) -> DataFrame:
    """The split of ``budget`` dollars over ranges that would have earned the most fees.

    ``ranges`` are rows of ``range_yields``; those without fees or reserves are
    no candidates. Returns the funded ranges with their deposit and what it
    would have earned. No candidates, or a budget of 0, give no rows.
    """
    candidates = (
        ranges.where((F.col("fee_usd") > 0) & (F.col("reserves_usd") > 0) & amounts.is_finite(F.col("reserves_usd")))
        .select("pool", "low_tick", "top_tick", "fee_usd", "reserves_usd")
        .checkpoint()
    )
    level = funding_level(candidates, budget) if budget > 0 else None
    if level is None:
        return candidates.limit(0).select("*", F.lit(0.0).alias("deposit_usd"), F.lit(0.0).alias("earned_usd"))
    deposit = F.col("deposit_usd")
    funded = candidates.withColumn("deposit_usd", _deposit(level)).where(deposit > 0)
    earned = F.col("fee_usd") * deposit / (F.col("reserves_usd") + deposit)
    return funded.withColumn("earned_usd", earned).select(*ALLOCATION_COLUMNS)
