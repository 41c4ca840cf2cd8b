"""Validation reasons, graph searches against brute force, approximate aggregates
within their error bounds, forecast quality laws and plan shape."""

from __future__ import annotations

import collections
import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pocketyield import jobs, load_tables
from pocketyield.operators import analytics, graph, models, ranges, reports, rollup, yields

from hand_tables import POOL_AB, POOL_XB, POOL_ZZ


def _bfs_hops(edges, sources, nodes):
    hops = {n: 0 for n in sources}
    frontier = list(sources)
    while frontier:
        nxt = []
        for n in frontier:
            for m in edges.get(n, ()):
                if m not in hops:
                    hops[m] = hops[n] + 1
                    nxt.append(m)
        frontier = nxt
    return {n: hops.get(n) for n in nodes}


def test_graph_queries_match_brute_force(spark, odd):
    t = load_tables(spark, odd)
    pools = [(r["t0"], r["t1"]) for r in t.pool_created.select(
        F.lower(F.trim("token0")).alias("t0"), F.lower(F.trim("token1")).alias("t1")).collect()]
    nodes = {r["a"] for r in t.erc20_tokens.select(F.lower(F.trim("contract_address")).alias("a")).collect()}
    nodes |= {a for p in pools for a in p}
    edges = collections.defaultdict(set)
    for a, b in pools:
        edges[a].add(b)
        edges[b].add(a)
    priced = {r["a"] for r in t.token_prices_daily.select(F.lower(F.trim("contract_address")).alias("a")).distinct().collect()}
    expected = _bfs_hops(edges, [n for n in nodes if n in priced], nodes)
    got = {r["token"]: (r["priced"], r["hops"]) for r in graph.price_reachable_tokens(
        t.pool_created, t.erc20_tokens, t.token_prices_daily).collect()}
    assert set(got) == nodes
    for n in nodes:
        assert got[n] == (n in priced, expected[n])
    components = {r["token"]: r for r in graph.token_pair_components(t.pool_created, t.erc20_tokens).collect()}
    for n in nodes:
        reach = {m for m, h in _bfs_hops(edges, [n], nodes).items() if h is not None}
        row = components[n]
        assert row["component"] == min(reach) and row["tokens"] == len(reach)
        assert row["pools"] == sum(1 for a, _ in pools if a in reach)


def _rank_ok(values, q, got, tolerance):
    values = sorted(values)
    n = len(values)
    target = q * n
    lo = sum(1 for v in values if v < got)
    hi = sum(1 for v in values if v <= got)
    return got in values and lo - tolerance * n - 1 <= target <= hi + tolerance * n + 1


def test_approximate_quantiles_are_real_values_near_their_rank(spark, odd):
    swaps = yields.swap_yields(load_tables(spark, odd)).cache()
    finite = collections.defaultdict(list)
    for r in swaps.select("pool", "yield_per_dollar").collect():
        y = r["yield_per_dollar"]
        if y is not None and math.isfinite(y):
            finite[r["pool"]].append(y)
    for r in analytics.yield_quantiles_approx(swaps).collect():
        values = finite[r["pool"]]
        assert r["swaps"] == len(values)
        assert r["p50"] <= r["p90"] <= r["p99"]
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert _rank_ok(values, q, r[col], 0.01)
    swaps.unpersist()


def test_approximate_distinct_recipients_within_bounds(spark, odd):
    t = load_tables(spark, odd)
    got = jobs.approx_distinct_recipients(spark, odd).collect()
    events = yields.events_by_pool(t.swap_events)
    exact = {
        (r["pool"], r["day"]): (r["n"], r["d"])
        for r in events.groupBy("pool", F.to_date("evt_block_time").alias("day"))
        .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("recipient").alias("d"))
        .collect()
    }
    within5 = 0
    for r in got:
        n, d = exact[(r["pool"], r["day"])]
        assert r["events"] == n and r["recipients"] <= n
        assert abs(r["recipients"] - d) <= 0.15 * d
        within5 += abs(r["recipients"] - d) <= 0.05 * d
    assert within5 >= 0.95 * len(got)


def test_sample_is_a_bernoulli_subset(spark, sf001):
    t = load_tables(spark, sf001)
    swaps = yields.swap_yields(t, pools=reports.pair_pools(t, *reports.DEFAULT_PAIR))
    full = {(r["evt_tx_hash"], r["evt_index"]): r["fee_usd"] for r in reports.swap_fee_series(swaps).collect()}
    f = 0.2
    sample = reports.sampled_swap_fee_series(swaps, f).collect()
    keys = [(r["evt_tx_hash"], r["evt_index"]) for r in sample]
    assert len(keys) == len(set(keys)) and all(k in full for k in keys)
    n = len(full)
    assert abs(len(sample) - n * f) <= 4 * math.sqrt(n * f * (1 - f)) + 1
    times = [r["evt_block_time"] for r in sample]
    assert times == sorted(times)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_previous_window(spark, folder):
    from hand_tables import table_folder

    windows = rollup.window_yields(yields.swap_yields(load_tables(spark, table_folder(folder)))).cache()
    pred = {(r["pool"], r["evt_block_time"]): r["predicted_yield"] for r in models.yield_forecast(windows).collect()}
    history = collections.defaultdict(list)
    for r in windows.orderBy("pool", "evt_block_time").collect():
        if math.isfinite(r["yield_per_dollar"]):
            history[r["pool"]].append((r["evt_block_time"], r["yield_per_dollar"]))
    model_err, naive_err = [], []
    for pool, rows in history.items():
        for (_, prev), (t, y) in zip(rows, rows[1:]):
            if t >= dt.datetime(2024, 6, 1):
                model_err.append(abs(math.log1p(y) - math.log1p(pred[(pool, t)])))
                naive_err.append(abs(math.log1p(y) - math.log1p(prev)))
    assert len(model_err) == len(pred) > 0
    assert np.mean(model_err) <= np.mean(naive_err)
    windows.unpersist()


def test_trend_classifier_beats_majority(spark, sf001):
    daily_rows = jobs.daily_pool_yields(spark, sf001).cache()
    out = models.yield_trend_classifier(daily_rows).collect()
    series = collections.defaultdict(dict)
    for r in daily_rows.collect():
        if math.isfinite(r["yield_per_dollar"]):
            series[r["pool"]][r["evt_block_time"].date()] = r["yield_per_dollar"]

    def label(pool, day):
        nxt = series[pool].get(day + dt.timedelta(days=1))
        return nxt is not None and nxt > series[pool][day]

    train = [label(p, d) for p, s in series.items() for d in s if d < dt.date(2024, 6, 1)]
    majority = sum(train) * 2 >= len(train)
    truth = [label(r["pool"], r["day"]) for r in out]
    assert len(out) == sum(1 for s in series.values() for d in s if d >= dt.date(2024, 6, 1))
    accuracy = np.mean([r["rises"] == t for r, t in zip(out, truth)])
    baseline = np.mean([majority == t for t in truth])
    assert accuracy >= baseline
    assert all(r["rises"] == (r["probability"] >= 0.5) and 0 <= r["probability"] <= 1 for r in out)
    daily_rows.unpersist()


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_swap_yields_plan_has_one_shuffle_and_no_python(spark, sf001):
    df = yields.swap_yields(load_tables(spark, sf001))
    plan = _plan(df)
    assert plan.count("Exchange hashpartitioning") == 1
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    scan = [ln for ln in df._jdf.queryExecution().executedPlan().toString().splitlines() if "swap_events" in ln]
    assert scan and "sender" not in " ".join(scan), "unused columns are pruned from the scan"


def test_window_rollup_aggregates_partially(spark, sf001):
    plan = _plan(rollup.window_yields(yields.swap_yields(load_tables(spark, sf001))))
    assert "HashAggregate" in plan and "SortAggregate" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_pair_filter_reaches_the_dimension(spark, hand):
    pools = reports.pair_pools(hand, "A", "B")
    assert {r["pool"] for r in pools.collect()} == {POOL_AB}
    assert POOL_XB and POOL_ZZ


@pytest.mark.parametrize("k", [1, 3])
def test_top_ranges_ranks(spark, odd, k):
    out = jobs.top_ranges(spark, odd, k).collect()
    by_pool = collections.defaultdict(list)
    for r in out:
        by_pool[r["pool"]].append(r)
    for rows in by_pool.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1)) and len(rows) <= k
        ys = [r["yield_per_dollar"] for r in rows]
        assert ys == sorted(ys, reverse=True)


def test_range_width_backtest_hand_case(hand):
    out = {
        (r["pool"], r["day"], r["width"]): r
        for r in ranges.range_width_backtest(yields.swap_yields(hand), widths=(0, 1)).collect()
    }
    # Pool ab opens 2024-01-01 at tick 30 (spacing 60): width 0 covers [0, 60), width 1 covers [-60, 120).
    def per_unit_value(lo, hi, tick=30):
        r, ra, rb = (math.sqrt(1.0001 ** t) for t in (tick, lo, hi))
        return (rb - r) / (rb * r) / 1e18 * 2.0 + (r - ra) / 1e18 * 2.0

    day = dt.date(2024, 1, 1)
    narrow = out[(POOL_AB, day, 0)]
    assert (narrow["low_tick"], narrow["top_tick"], narrow["swaps_in_range"]) == (0, 60, 1)
    assert narrow["fee_per_dollar"] == 0.0, "the opening swap came before the position"
    wide = out[(POOL_AB, day, 1)]
    assert (wide["low_tick"], wide["top_tick"], wide["swaps_in_range"]) == (-60, 120, 3)
    # Swaps at ticks -30 and -60 earn; the one at 30 opens the day and the one at tick 0 has no active liquidity.
    expected = (3.0 + 0.6) / per_unit_value(-60, 120) / 1e24
    assert math.isclose(wide["fee_per_dollar"], expected, rel_tol=1e-9)
    assert (POOL_AB, dt.date(2024, 1, 2), 0) not in out, "a day without both prices has no position value"


def test_window_quantiles_are_real_values_near_their_rank(spark, odd):
    windows = rollup.window_yields(yields.swap_yields(load_tables(spark, odd))).cache()
    by_day = collections.defaultdict(list)
    for r in windows.select("evt_block_time", "yield_per_dollar").collect():
        if math.isfinite(r["yield_per_dollar"]):
            by_day[r["evt_block_time"].date()].append(r["yield_per_dollar"])
    out = analytics.window_yield_quantiles_approx(windows).collect()
    assert {r["day"] for r in out} == set(by_day)
    for r in out:
        values = by_day[r["day"]]
        assert r["windows"] == len(values) and r["p10"] <= r["p50"] <= r["p90"]
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            assert _rank_ok(values, q, r[col], 0.01)
    windows.unpersist()
