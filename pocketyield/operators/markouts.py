"""What providers kept of their fees after the price moved on: markouts.

A swap's gain is what the pool took in less what it paid out, valued at the
pool's price some time later. That price is an as-of lookup: the pool's last
swap at or before the later moment.

All swaps of one pool and block time share the same later price, so the feed
is first combined to one row per pool and block (partly before the shuffle).
The lookup then runs over pool and stretches of time, never over a whole pool:
blocks near the end of a stretch are copied into the next one, so that the
last price crosses the edge.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions import amounts, ticks
from pocketyield.functions.timebuckets import epoch_microseconds, utc_day

DELAY = dt.timedelta(minutes=30)
STRETCH = dt.timedelta(days=1)
_MICROSECOND = dt.timedelta(microseconds=1)


def pool_blocks(swap_yields: DataFrame) -> DataFrame:
    """Per pool and block time: its last tick, and the sums of the swaps whose gain can be valued."""
    valued = F.col("amount0").isNotNull() & F.col("amount1").isNotNull() & F.col("reserves_usd").isNotNull()
    total = lambda name: F.sum(F.when(valued, F.col(name))).alias(name)
    return (
        swap_yields.where(F.col("tick").isNotNull())
        .groupBy("pool", "evt_block_time", "decimals1", "token1_price")
        .agg(
            F.max_by("tick", F.struct("evt_index", "evt_tx_hash")).alias("tick"),
            F.count_if(valued).alias("swaps"),
            *[total(name) for name in ("amount0", "amount1", "fee_usd", "reserves_usd")],
        )
    )


def with_later_tick(blocks: DataFrame, delay: dt.timedelta = DELAY, stretch: dt.timedelta = STRETCH) -> DataFrame:
    """Adds ``later_tick``: the tick of the pool's last block at most ``delay`` after each block's own time.

    Reads pool, evt_block_time, tick; needs one row per pool and time. Work per
    task is bounded by the blocks of one pool within a ``stretch`` of time.
    """
    wait, size = delay // _MICROSECOND, max(delay, stretch) // _MICROSECOND
    at, chunk = epoch_microseconds("evt_block_time"), lambda t: F.floor(t / F.lit(size))
    place = lambda t, asks, chunk: F.struct(
        chunk.alias("_chunk"), t.alias("_at"), F.lit(asks).alias("_asks")
    )
    # Each block offers its price in its own stretch and, near the end, in the next one; it asks for one later on.
    places = F.array(place(at, False, chunk(at)), place(at + wait, True, chunk(at + wait)))
    ending = chunk(at + wait) > chunk(at)
    places = F.when(ending, F.array_append(places, place(at, False, chunk(at) + 1))).otherwise(places)
    placed = blocks.withColumn("_place", F.explode(places)).select("*", "_place.*").drop("_place")
    past = Window.partitionBy("pool", "_chunk").orderBy("_at", "_asks").rowsBetween(Window.unboundedPreceding, 0)
    latest = F.last(F.when(~F.col("_asks"), F.col("tick")), ignorenulls=True).over(past)
    return placed.withColumn("later_tick", latest).where("_asks").drop("_chunk", "_at", "_asks")


def pool_markouts(swap_yields: DataFrame, delay: dt.timedelta = DELAY) -> DataFrame:
    """Per pool and UTC day: swaps, fees, gain at the price ``delay`` later, and that gain per dollar of mean reserves.

    Counted are swaps with a tick, both amounts and priced reserves. Fees are
    part of the amounts, so a pool whose gain is negative lost more to the
    price than it earned.
    """
    raw_gain = F.col("amount0") * ticks.tick_price(F.col("later_tick")) + F.col("amount1")
    gain = amounts.scale_decimals(raw_gain, F.col("decimals1")) * F.col("token1_price")
    daily = (
        with_later_tick(pool_blocks(swap_yields), delay)
        .where(F.col("swaps") > 0)
        .groupBy("pool", utc_day("evt_block_time").alias("day"))
        .agg(
            F.sum("swaps").alias("swaps"),
            F.sum("fee_usd").alias("fee_usd"),
            F.sum(gain).alias("gain_usd"),
            F.sum("reserves_usd").alias("_reserves"),
        )
    )
    net = amounts.safe_ratio(F.col("gain_usd"), F.col("_reserves") / F.col("swaps"))
    return daily.select("pool", "day", "swaps", "fee_usd", "gain_usd", net.alias("net_yield_per_dollar"))
