"""How far prices stray: how long a range of ticks keeps earning, and which band the next day's trading will stay in.

Both look at a pool's later or earlier swaps, but no task reads a whole pool.
What lies between two moments is put together from the rest of the first hour,
the whole hours between, and the start of the last hour. Only whole hours,
whose number the calendar bounds, are compared across a pool's history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions.timebuckets import epoch_microseconds, utc_day
from pocketyield.operators.joins import lookup_join

HALF_WIDTHS = (100, 500, 1000, 2500)
HORIZONS = (1, 7, 30)  # days
_HOUR = 3_600_000_000  # microseconds
_DAY = 24 * _HOUR

FORECAST_START = dt.date(2024, 6, 1)
MISS_WEIGHT = 10  # a tick outside the band costs as much as this many ticks of width
POOL_TRUST = 200  # swaps after which a pool's own movements count as much as those of all pools


def _hourly_extremes(swaps: DataFrame, horizons: tuple[int, ...]) -> DataFrame:
    """Per pool and hour with swaps: for each horizon, the extreme ticks of the whole hours that lie within it."""
    hours = swaps.groupBy("pool", "_hour").agg(F.min("tick").alias("low"), F.max("tick").alias("high"))
    within = lambda days: Window.partitionBy("pool").orderBy("_hour").rangeBetween(1, 24 * days - 1)
    extremes = lambda days: F.struct(
        F.lit(days).alias("days"), F.min("low").over(within(days)).alias("low"), F.max("high").over(within(days)).alias("high")
    )
    return hours.select("pool", "_hour", F.array(*[extremes(d) for d in horizons]).alias("_between"))


def with_later_extremes(swaps: DataFrame, horizons: tuple[int, ...] = HORIZONS) -> DataFrame:
    """One row per swap and horizon that ends by the last swap of all pools: ``low`` and ``high``, the extreme ticks.

    Reads pool, evt_block_time, evt_index, evt_tx_hash, tick (not null). The
    extremes take in the swap's own tick and those of all later swaps of its
    pool up to and including the horizon's end.
    """
    at = epoch_microseconds("evt_block_time")
    swaps = swaps.select("pool", "evt_index", "evt_tx_hash", "tick", at.alias("_at"), F.floor(at / _HOUR).alias("_hour"))
    swaps = swaps.checkpoint()
    later = (
        Window.partitionBy("pool", "_hour")
        .orderBy(F.desc("_at"), F.desc("evt_index"), F.desc("evt_tx_hash"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    opened = swaps.select(
        "pool", "_hour", "_at", "tick", F.min("tick").over(later).alias("_low"), F.max("tick").over(later).alias("_high")
    )
    asked = (
        opened.join(_hourly_extremes(swaps, horizons), ["pool", "_hour"])
        .withColumn("_b", F.explode("_between"))
        .select(
            "pool",
            (F.col("_hour") + 24 * F.col("_b.days")).alias("_hour"),
            (F.col("_at") + _DAY * F.col("_b.days")).alias("_at"),
            "tick",
            F.col("_b.days").alias("days"),
            F.least("_low", "_b.low").alias("_low"),
            F.greatest("_high", "_b.high").alias("_high"),
        )
    )
    end = swaps.agg(F.max("_at").alias("_end"))
    asked = asked.join(F.broadcast(end), F.col("_at") <= F.col("_end")).drop("_end")
    # In the horizon's last hour, each question meets the swaps up to its own moment; those have no horizon.
    both = asked.unionByName(swaps.select("pool", "_hour", "_at", "tick"), allowMissingColumns=True)
    so_far = Window.partitionBy("pool", "_hour").orderBy("_at", F.col("days").asc_nulls_first())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    traded = F.when(F.col("days").isNull(), F.col("tick"))
    reached = both.withColumns({"_first": F.min(traded).over(so_far), "_last": F.max(traded).over(so_far)})
    return reached.where(F.col("days").isNotNull()).select(
        "pool", "tick", "days", F.least("_low", "_first").alias("low"), F.greatest("_high", "_last").alias("high")
    )


def range_lifetimes(
    swap_yields: DataFrame, half_widths: tuple[int, ...] = HALF_WIDTHS, horizons: tuple[int, ...] = HORIZONS
) -> DataFrame:
    """Per pool, half-width and horizon: how many ranges, one opened around each swap, the price never left in time."""
    moved = F.greatest(F.col("high") - F.col("tick"), F.col("tick") - F.col("low"))
    counts = (
        with_later_extremes(swap_yields.where(F.col("tick").isNotNull()), horizons)
        .groupBy("pool", "days")
        .agg(F.count(F.lit(1)).alias("ranges"), *[F.count_if(moved <= w).alias(f"_{w}") for w in half_widths])
    )
    of_width = [F.struct(F.lit(w).alias("half_width"), F.col(f"_{w}").alias("survived")) for w in half_widths]
    return counts.withColumn("_w", F.explode(F.array(*of_width))).select(
        "pool", "_w.half_width", "days", "ranges", "_w.survived", (F.col("_w.survived") / F.col("ranges")).alias("share")
    )


def last_ticks_before(swaps: DataFrame) -> DataFrame:
    """Per pool and UTC day with swaps, but for its first: ``last_tick``, the pool's last tick of any earlier day."""
    order = F.struct("evt_block_time", "evt_index", "evt_tx_hash")
    daily = swaps.groupBy("pool", utc_day("evt_block_time").alias("day")).agg(F.max_by("tick", order).alias("tick"))
    before = F.lag("tick").over(Window.partitionBy("pool").orderBy("day"))
    return daily.select("pool", "day", before.alias("last_tick")).where(F.col("last_tick").isNotNull())


def price_band_forecast(swap_yields: DataFrame, start: dt.date = FORECAST_START) -> DataFrame:
    """Band of ticks expected to hold the middle 80 % of each pool's ticks on every day from ``start`` on.

    The band lies around the pool's last tick of an earlier day. Its half-width
    is the distance that 80 % of the swaps before ``start`` kept to such a tick,
    which is the best one where a miss weighs ten times as much as width. A
    pool's own distance counts the more, the more swaps it has; one without any
    takes that of all pools.
    """
    swaps = swap_yields.where(F.col("tick").isNotNull()).select(
        "pool", "evt_block_time", "evt_index", "evt_tx_hash", "tick"
    ).checkpoint()
    opening = last_ticks_before(swaps).checkpoint()
    past = swaps.withColumn("day", utc_day("evt_block_time")).where(F.col("day") < F.lit(start))
    distance = F.abs(F.col("tick") - F.col("last_tick"))
    strayed = lookup_join(past, opening, ["pool", "day"], "inner").select("pool", distance.alias("distance"))
    kept = F.percentile_approx("distance", 1 - 2 / MISS_WEIGHT, 10_000)
    of_pool = strayed.groupBy("pool").agg(kept.alias("own"), F.count(F.lit(1)).alias("swaps"))
    of_all = strayed.agg(F.coalesce(kept, F.lit(0)).alias("usual"))
    days = opening.where(F.col("day") >= F.lit(start)).join(of_pool, "pool", "left").join(F.broadcast(of_all))
    trust = F.coalesce(F.col("swaps") / (F.col("swaps") + POOL_TRUST), F.lit(0.0))
    half = F.round(trust * F.coalesce("own", F.lit(0)) + (1 - trust) * F.col("usual")).cast("int")
    return days.select(
        "pool", "day", (F.col("last_tick") - half).alias("low_tick"), (F.col("last_tick") + half).alias("top_tick")
    )
