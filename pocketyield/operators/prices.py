"""Prices seen in the swaps themselves, against and beyond the published daily ones.

Both operators first combine the feed to small tables (per hour and token
pair, or per pool and day) with partial aggregation, so a busy pool or token
never gathers its swaps in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pocketyield.functions import amounts, ticks
from pocketyield.functions.addresses import canonical
from pocketyield.functions.timebuckets import HOUR, utc_day, window_start
from pocketyield.operators import dimensions

STABLE_LOW, STABLE_HIGH = 0.95, 1.05  # published prices of a token that follows the dollar


def stable_tokens(token_prices_daily: DataFrame) -> DataFrame:
    """Tokens (column ``token``) whose published prices all lie close to one dollar."""
    spread = dimensions.daily_prices(token_prices_daily).groupBy("token").agg(
        F.min("price").alias("_low"), F.max("price").alias("_high")
    )
    return spread.where((F.col("_low") >= STABLE_LOW) & (F.col("_high") <= STABLE_HIGH)).select("token")


def hourly_trades(swap_yields: DataFrame) -> DataFrame:
    """Per UTC hour and ordered pair of tokens: how much of each was traded against the other, in whole tokens.

    Every pair appears twice, once from each token's side (token, other).
    """
    traded = lambda leg: F.sum(F.abs(amounts.scale_decimals(F.col(f"amount{leg}"), F.col(f"decimals{leg}"))))
    pairs = (
        swap_yields.where((F.col("amount0") != 0) & (F.col("amount1") != 0))
        .groupBy(window_start("evt_block_time", HOUR).alias("hour"), "token0", "token1")
        .agg(traded(0).alias("_amount0"), traded(1).alias("_amount1"))
    )
    side = lambda own, other: F.struct(
        F.col(f"token{own}").alias("token"),
        F.col(f"token{other}").alias("other"),
        F.col(f"_amount{own}").alias("amount"),
        F.col(f"_amount{other}").alias("other_amount"),
    )
    return pairs.select("hour", F.inline(F.array(side(0, 1), side(1, 0))))


def hourly_token_prices(
    swap_yields: DataFrame, token_prices_daily: DataFrame, stable: DataFrame | None = None
) -> DataFrame:
    """USD price per token and UTC hour, spread from stable tokens through the hour's trades.

    A traded stable token (``stable``, column ``token``; by default those of
    ``stable_tokens``) costs its published price of the day, or 1 without one.
    Each further step prices the tokens traded against those of the step
    before: the value of what was paid for them over their own amount, in all
    pools together. ``hops`` counts the steps. Steps end when no token can be
    added, after as many as the longest chain of trades; each is checkpointed.
    """
    trades = hourly_trades(swap_yields).checkpoint()
    start = stable.select(canonical("token").alias("token")) if stable is not None else stable_tokens(token_prices_daily)
    published = dimensions.daily_prices(token_prices_daily).withColumnRenamed("day", "_day")
    reached = (
        trades.select("hour", "token", utc_day("hour").alias("_day"))
        .distinct()
        .join(start.distinct(), "token", "left_semi")
        .join(published, ["token", "_day"], "left")
        .select("token", "hour", F.coalesce("price", F.lit(1.0)).alias("price"), F.lit(0).alias("hops"))
        .checkpoint()
    )
    latest, hops = reached, 0
    while not latest.isEmpty():
        hops += 1
        paid = latest.select("hour", F.col("token").alias("other"), F.col("price").alias("_paid"))
        latest = (
            trades.join(reached.select("hour", "token"), ["hour", "token"], "left_anti")
            .join(paid, ["hour", "other"])
            .groupBy("token", "hour")
            .agg((F.sum(F.col("other_amount") * F.col("_paid")) / F.sum("amount")).alias("price"))
            .withColumn("hops", F.lit(hops))
            .checkpoint()
        )
        reached = reached.unionByName(latest)
    return reached


def price_mismatch_report(swap_yields: DataFrame) -> DataFrame:
    """Per pool and UTC day: the mean tick traded, the tick that published prices imply, and the ratio of the two prices.

    Days without both published prices, or with one that is not positive, are left out.
    """
    priced = swap_yields.where(
        F.col("tick").isNotNull() & (F.col("token0_price") > 0) & (F.col("token1_price") > 0)
    )
    # Prices and decimals are constant per pool and day.
    daily = priced.groupBy(
        "pool", utc_day("evt_block_time").alias("day"), "token0_price", "token1_price", "decimals0", "decimals1"
    ).agg(F.count(F.lit(1)).alias("swaps"), F.avg("tick").alias("traded_tick"))
    # Logarithms are added, since a quotient of extreme prices can leave the range of doubles.
    log_price = (
        F.ln("token0_price") - F.ln("token1_price") + (F.col("decimals1") - F.col("decimals0")) * F.ln(F.lit(10.0))
    )
    report = daily.withColumn("published_tick", log_price / F.ln(F.lit(ticks.TICK_BASE)))
    ratio = ticks.tick_price(F.col("traded_tick") - F.col("published_tick"))
    return report.select("pool", "day", "swaps", "traded_tick", "published_tick", ratio.alias("price_ratio"))
