"""Daily and hourly pool rollups, fee-tier comparison, volumes and leaderboards.

Daily and hourly windows use exactly the 30-minute window rules with another
width. Per-token views stack each swap's two legs with ``explode`` (one pass
over the swaps, no union that would scan and shuffle the feed twice).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions import amounts
from pocketyield.functions.timebuckets import DAY, HOUR, utc_day
from pocketyield.operators import rollup
from pocketyield.operators.yields import input_value_usd


def hourly_pool_yields(swap_yields: DataFrame) -> DataFrame:
    """Window yields per pool and UTC hour."""
    return rollup.window_yields(swap_yields, HOUR)


def daily_pool_yields(swap_yields: DataFrame) -> DataFrame:
    """Window yields per pool and UTC day (``evt_block_time`` is midnight)."""
    return rollup.window_yields(swap_yields, DAY)


def fee_tier_comparison(swap_yields: DataFrame) -> DataFrame:
    """Per token pair and day, the pair's fee-tier pools ranked by daily yield (ties to the lower fee)."""
    carry = ["token0", "token1", "fee"]
    daily = rollup.complete_windows(rollup.window_aggregates(swap_yields, DAY, carry), carry)
    daily = daily.where(amounts.is_finite(F.col("yield_per_dollar"))).withColumn("day", utc_day("evt_block_time"))
    pair_day = Window.partitionBy("token0", "token1", "day")
    ranked = daily.withColumns(
        {
            "tiers": F.count(F.lit(1)).over(pair_day).cast("int"),
            "rank": F.row_number()
            .over(pair_day.orderBy(F.col("yield_per_dollar").desc(), F.col("fee").asc()))
            .cast("int"),
        }
    )
    return ranked.select("token0", "token1", "day", "pool", "fee", "yield_per_dollar", "tiers", "rank")


def pool_leaderboard(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pools with the highest finite daily yield of each day (ties to the lower address)."""
    finite = daily.where(amounts.is_finite(F.col("yield_per_dollar"))).withColumn("day", utc_day("evt_block_time"))
    best = Window.partitionBy("day").orderBy(F.col("yield_per_dollar").desc(), F.col("pool").asc())
    ranked = finite.withColumn("rank", F.row_number().over(best).cast("int"))
    return ranked.where(F.col("rank") <= k).select("day", "rank", "pool", "symbol0", "symbol1", "yield_per_dollar")


def pool_volume_usd(valued: DataFrame) -> DataFrame:
    """Per pool and UTC day: swaps, priced swaps, USD input volume over priced swaps, and USD fees."""
    with_value = valued.withColumns({"day": utc_day("evt_block_time"), "_value": input_value_usd()})
    return with_value.groupBy("pool", "day").agg(
        F.count(F.lit(1)).alias("swaps"),
        F.count("_value").alias("priced_swaps"),
        F.coalesce(F.sum("_value"), F.lit(0.0)).alias("volume_usd"),
        F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd"),
    )


def swap_legs(swap_yields: DataFrame) -> DataFrame:
    """One row per swap and leg: token, symbol, amount, USD fee and USD price of that leg, plus the day."""
    legs = F.array(
        F.struct(
            F.col("token0").alias("token"),
            F.col("symbol0").alias("symbol"),
            F.col("amount0").alias("amount"),
            F.col("fee0_usd").alias("fee_usd"),
            F.col("token0_price").alias("price"),
        ),
        F.struct(
            F.col("token1").alias("token"),
            F.col("symbol1").alias("symbol"),
            F.col("amount1").alias("amount"),
            F.col("fee1_usd").alias("fee_usd"),
            F.col("token1_price").alias("price"),
        ),
    )
    return swap_yields.select(utc_day("evt_block_time").alias("day"), F.inline(legs))


def token_fee_income(swap_yields: DataFrame) -> DataFrame:
    """Per token and UTC day: swaps that sold the token into a pool, and the USD fees they paid in it."""
    sold = swap_legs(swap_yields).where(F.col("amount") > 0)
    return sold.groupBy("token", "day", "symbol").agg(
        F.count(F.lit(1)).alias("swaps"), F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd")
    ).select("token", "day", "symbol", "swaps", "fee_usd")


def price_coverage_gaps(swap_yields: DataFrame) -> DataFrame:
    """Token-days that swaps needed a USD price for but the daily price table lacks."""
    missing = swap_legs(swap_yields).where(F.col("price").isNull())
    return missing.groupBy("token", "day", "symbol").agg(F.count(F.lit(1)).alias("swaps")).select(
        "token", "day", "symbol", "swaps"
    )


def monthly_pool_yields(swap_yields: DataFrame) -> DataFrame:
    """Per pool and UTC calendar month: the window rules over the month, plus the yield annualised.

    ``annualized_yield = yield_per_dollar * 365 / days in the month``; months
    with any null output or a 0/0 yield are dropped, +Infinity is kept.
    """
    keyed = swap_yields.withColumn("month", F.trunc(utc_day("evt_block_time"), "month"))
    grouped = keyed.groupBy("pool", "month", "symbol0", "symbol1").agg(
        F.count(F.lit(1)).alias("swaps"),
        F.coalesce(F.sum("fee_usd"), F.lit(0.0)).alias("fee_usd"),
        F.avg("reserves_usd").alias("reserves_usd"),
    )
    rated = grouped.withColumn("yield_per_dollar", amounts.window_yield(F.col("fee_usd"), F.col("reserves_usd")))
    days = F.dayofmonth(F.last_day("month"))
    out = rated.withColumn("annualized_yield", F.col("yield_per_dollar") * F.lit(365.0) / days)
    columns = ["pool", "month", "symbol0", "symbol1", "swaps", "fee_usd", "reserves_usd", "yield_per_dollar", "annualized_yield"]
    return out.dropna(how="any", subset=columns).select(*columns)


def round_trip_volume(swaps: DataFrame) -> DataFrame:
    """Per pool and UTC day: the part of the volume, in whole token0, that the same traders bought and sold back.

    ``swaps`` are rows of ``known_token_swaps``; those without ``amount0`` are left out, and a trader is a swap's recipient.
    """
    amount = amounts.scale_decimals(F.col("amount0"), F.col("decimals0"))
    moved = lambda side: F.coalesce(F.sum(F.when(side, F.abs(amount))), F.lit(0.0))
    traders = (
        swaps.where(F.col("amount0").isNotNull())
        .groupBy("pool", "day", "recipient")
        .agg(
            F.count(F.lit(1)).alias("swaps"),
            moved(F.col("amount0") > 0).alias("sold"),
            moved(F.col("amount0") < 0).alias("bought"),
        )
    )
    daily = traders.groupBy("pool", "day").agg(
        F.sum("swaps").alias("swaps"),
        F.count("recipient").alias("traders"),
        F.sum(F.col("sold") + F.col("bought")).alias("volume0"),
        F.sum(2 * F.least("sold", "bought")).alias("round_trip0"),
    )
    share = amounts.safe_ratio(F.col("round_trip0"), F.col("volume0"))
    return daily.withColumn("round_trip_share", share)
