"""Window rollups and dashboard views on the hand-checked cases."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from pocketyield.operators import reports, rollup, yields

from hand_tables import POOL_AB, POOL_UW


def _windows(df):
    return {(r["pool"], r["evt_block_time"]): r for r in df.collect()}


def test_window_yields_hand_cases(hand):
    out = _windows(rollup.window_yields(yields.swap_yields(hand)))
    t = dt.datetime
    assert set(out) == {
        (POOL_AB, t(2024, 1, 1, 0, 0)),
        (POOL_AB, t(2024, 1, 1, 0, 30)),
        (POOL_AB, t(2024, 1, 1, 2, 0)),
        (POOL_UW, t(2024, 1, 1, 0, 0)),
    }, "the window of swaps 5 and 6 has no priced reserves and is dropped"
    w = out[(POOL_AB, t(2024, 1, 1, 0, 0))]
    assert math.isclose(w["fee_usd"], 9.0) and math.isclose(w["reserves_usd"], 5995.20946271, rel_tol=1e-9)
    assert (w["low_tick"], w["top_tick"]) == (-60, 60)
    assert math.isclose(w["yield_per_dollar"], 1.501198591e-3, rel_tol=1e-8)
    assert out[(POOL_AB, t(2024, 1, 1, 2, 0))]["yield_per_dollar"] == float("inf")
    assert math.isclose(out[(POOL_UW, t(2024, 1, 1, 0, 0))]["yield_per_dollar"], 2.236197240e-5, rel_tol=1e-8)
    assert w["symbol0"] == "A" and w["symbol1"] == "B"


def test_window_aggregates_keep_incomplete_windows(hand):
    aggs = _windows(rollup.window_aggregates(yields.swap_yields(hand)))
    day2 = aggs[(POOL_AB, dt.datetime(2024, 1, 2, 0, 0))]
    assert day2["swaps"] == 2 and day2["reserves_usd"] is None and day2["yield_per_dollar"] is None
    assert math.isclose(day2["fee_usd"], 6.0)
    complete = rollup.complete_windows(rollup.window_aggregates(yields.swap_yields(hand)))
    assert complete.count() == 4


def test_all_null_fees_sum_to_zero(hand, spark):
    swaps = yields.swap_yields(hand).withColumn("fee_usd", F.lit(None).cast("double"))
    aggs = rollup.window_aggregates(swaps).collect()
    assert all(r["fee_usd"] == 0.0 for r in aggs)


def test_latest_snapshot_per_pool(hand):
    latest = {r["pool"]: r for r in reports.latest_snapshot(rollup.window_yields(yields.swap_yields(hand))).collect()}
    assert latest[POOL_AB]["evt_block_time"] == dt.datetime(2024, 1, 1, 2, 0)
    assert latest[POOL_UW]["evt_block_time"] == dt.datetime(2024, 1, 1, 0, 0)
    assert latest[POOL_AB]["pair"] == "A_B"


def test_rollup_ignores_row_order_and_partitioning(hand):
    swaps = yields.swap_yields(hand)
    a = sorted(map(tuple, rollup.window_yields(swaps).collect()))
    b = sorted(map(tuple, rollup.window_yields(swaps.repartition(7).orderBy(F.rand(3))).collect()))
    assert a == b


def test_pair_views(hand):
    pools = reports.pair_pools(hand, "B", "A")
    swaps = yields.swap_yields(hand, pools=pools)
    rows = reports.pair_swaps(swaps).collect()
    assert {r["pair"] for r in rows} == {"A_B"} and len(rows) == 6
    series = reports.swap_fee_series(swaps).collect()
    times = [r["evt_block_time"] for r in series]
    assert times == sorted(times)
    metrics = reports.window_metric_series(rollup.window_yields(swaps)).collect()
    assert len(metrics) == 3 * 3
    assert {r["metric"] for r in metrics} == {"fee_usd", "reserves_usd", "yield_per_dollar"}
    assert reports.pair_pools(hand, "a", "b").count() == 0, "symbols compare exactly"


def test_hour_fees_equal_their_half_hours(spark, sf001):
    from pocketyield import load_tables
    from pocketyield.operators import daily

    swaps = yields.swap_yields(load_tables(spark, sf001)).cache()
    halves = rollup.window_aggregates(swaps).withColumn("hour", F.date_trunc("hour", "evt_block_time"))
    by_hour = {
        (r["pool"], r["hour"].replace(tzinfo=None)): r["fee"]
        for r in halves.groupBy("pool", "hour").agg(F.sum("fee_usd").alias("fee")).collect()
    }
    for r in daily.hourly_pool_yields(swaps).collect():
        assert math.isclose(r["fee_usd"], by_hour[(r["pool"], r["evt_block_time"])], rel_tol=1e-9, abs_tol=1e-12)
    swaps.unpersist()
