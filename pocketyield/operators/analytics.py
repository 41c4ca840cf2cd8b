"""Time-series signals over the window table and approximate distributions.

Window-table signals partition by pool over the small window table. The
approximate aggregates are mergeable sketches (percentile digests, HyperLogLog)
so they aggregate partially on each task: a pool holding a third of all swaps
never sends its raw values to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions import amounts
from pocketyield.functions.timebuckets import epoch_seconds, utc_day

DAY_SECONDS = 86_400
# Relative rank error 1/accuracy of percentile_approx: 1e-4, far inside a 1% rank tolerance.
PERCENTILE_ACCURACY = 10_000
# Distinct-count sketch size: 2^14 slots, about 0.8% relative error once a
# group outgrows the sketch's exact list of hashed values.
DISTINCT_LG_K = 14


def yield_momentum(
    windows: DataFrame, lookback_seconds: int = DAY_SECONDS, carry: Sequence[str] = ()
) -> DataFrame:
    """Trailing mean yield and mid tick over the past ``lookback_seconds`` of each finite-yield window.

    The trailing set of a window starting at ``s`` is its pool's windows with
    start in ``(s - lookback, s]``: a time range, not a row count, since windows
    have gaps. ``carry`` names further columns of ``windows`` to keep.
    """
    finite = windows.where(amounts.is_finite(F.col("yield_per_dollar"))).withColumns(
        {
            "_t": epoch_seconds("evt_block_time"),
            "mid_tick": (F.col("low_tick") + F.col("top_tick")) / F.lit(2.0),
        }
    )
    trailing = Window.partitionBy("pool").orderBy("_t").rangeBetween(-(lookback_seconds - 1), 0)
    out = finite.withColumns(
        {
            "trailing_windows": F.count(F.lit(1)).over(trailing),
            "trailing_mean_yield": F.avg("yield_per_dollar").over(trailing),
            "trailing_mean_mid_tick": F.avg("mid_tick").over(trailing),
        }
    )
    return out.select(
        "pool",
        "evt_block_time",
        "yield_per_dollar",
        "trailing_windows",
        "trailing_mean_yield",
        (F.col("yield_per_dollar") - F.col("trailing_mean_yield")).alias("yield_trend"),
        "mid_tick",
        "trailing_mean_mid_tick",
        (F.col("mid_tick") - F.col("trailing_mean_mid_tick")).alias("tick_trend"),
        *carry,
    )


def window_yield_changes(windows: DataFrame) -> DataFrame:
    """Each window against its pool's previous surviving window: gap and yield change."""
    by_time = Window.partitionBy("pool").orderBy("evt_block_time")
    out = windows.withColumns(
        {
            "prev_start": F.lag("evt_block_time").over(by_time),
            "prev_yield": F.lag("yield_per_dollar").over(by_time),
        }
    )
    gap = F.expr("timestampdiff(MINUTE, prev_start, evt_block_time)")
    change = F.when(
        amounts.is_finite(F.col("yield_per_dollar")) & amounts.is_finite(F.col("prev_yield")),
        F.col("yield_per_dollar") - F.col("prev_yield"),
    )
    return out.select(
        "pool",
        "evt_block_time",
        "yield_per_dollar",
        "prev_start",
        "prev_yield",
        gap.cast("bigint").alias("gap_minutes"),
        change.alias("yield_change"),
    )


def yield_quantiles_approx(swap_yields: DataFrame) -> DataFrame:
    """Per pool: exact count and approximate 50th, 90th and 99th percentile of finite per-swap yields."""
    finite = swap_yields.where(amounts.is_finite(F.col("yield_per_dollar")))
    q = F.percentile_approx("yield_per_dollar", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (
        finite.groupBy("pool")
        .agg(F.count(F.lit(1)).alias("swaps"), q.alias("_q"))
        .select("pool", "swaps", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))
    )


def window_yield_quantiles_approx(windows: DataFrame) -> DataFrame:
    """Per UTC day: exact count and approximate 10th, 50th and 90th percentile of finite window yields."""
    finite = windows.where(amounts.is_finite(F.col("yield_per_dollar"))).withColumn("day", utc_day("evt_block_time"))
    q = F.percentile_approx("yield_per_dollar", [0.1, 0.5, 0.9], PERCENTILE_ACCURACY)
    return (
        finite.groupBy("day")
        .agg(F.count(F.lit(1)).alias("windows"), q.alias("_q"))
        .select("day", "windows", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))
    )


def approx_distinct_recipients(events: DataFrame) -> DataFrame:
    """Per pool and UTC day: exact event count and a sketch estimate of distinct recipients.

    ``events`` are first deliveries with canonical ``pool`` and ``recipient``.
    The HyperLogLog sketch keeps small groups as an exact list of hashed
    values, so few-recipient days are counted exactly instead of losing a
    recipient to a shared register; sketches merge map-side. The estimate is
    capped at the event count, which bounds it from above.
    """
    daily = events.withColumn("day", utc_day("evt_block_time")).groupBy("pool", "day").agg(
        F.count(F.lit(1)).alias("events"),
        F.hll_sketch_estimate(F.hll_sketch_agg("recipient", DISTINCT_LG_K)).alias("_estimate"),
    )
    return daily.select("pool", "day", "events", F.least("_estimate", "events").alias("recipients"))
