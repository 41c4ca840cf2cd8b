"""What providers earn: markouts, prices from trades, budget splits and rebalancing, on cases worked out by hand or by loops."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import pytest
from pyspark.sql import functions as F

from pocketyield.operators import allocation, markouts, price_bands, prices, ranges, rebalancing, yields
from pocketyield.sources.schemas import SWAP_YIELDS
from pocketyield.sources.tables import load_tables

from hand_tables import table_folder

START = dt.datetime(2024, 5, 1)


def swap_rows(spark, rows):
    """Per-swap rows from the given values; the rest describes a pool of two tokens worth one dollar each."""
    plain = {
        "pool": "p", "token0": "a", "token1": "b", "symbol0": "A", "symbol1": "B", "decimals0": 0, "decimals1": 0,
        "fee": 3000, "tickSpacing": 10, "tick": 0, "liquidity": 1e6, "amount0": 1.0, "amount1": -1.0, "low_tick": 0,
        "top_tick": 10, "token0_price": 1.0, "token1_price": 1.0, "fee_usd": 1.0, "reserves_usd": 100.0,
    }
    full = [{**plain, "evt_tx_hash": f"{i:03}", "evt_index": i, **row} for i, row in enumerate(rows)]
    return spark.createDataFrame([tuple(r.get(f.name) for f in SWAP_YIELDS.fields) for r in full], SWAP_YIELDS)


@pytest.mark.parametrize("stretch", [dt.timedelta(minutes=7), dt.timedelta(days=1)])
def test_markouts_use_the_last_price_within_the_delay(spark, stretch):
    # Made-up swaps around midnight, several of them in one block and with the same log index.
    minutes = [0, 0, 0, 12, 30, 31, 31, 75, 1410, 1439, 1441, 1469, 1470, 1500]
    swaps = [
        {"evt_block_time": START + dt.timedelta(minutes=m), "evt_index": i // 2, "tick": None if i == 4 else 100 * i, "pool": "pq"[i % 5 == 3]}
        for i, m in enumerate(minutes)
    ]
    found = markouts.with_later_tick(markouts.pool_blocks(swap_rows(spark, swaps)), dt.timedelta(minutes=30), stretch)
    order = [(s["pool"], s["evt_block_time"], s["evt_index"], i, s["tick"]) for i, s in enumerate(swaps) if s["tick"] is not None]
    expected = {
        (pool, time): max(o for o in order if o[0] == pool and o[1] <= time + dt.timedelta(minutes=30))[4]
        for pool, time, *_ in order
    }
    assert {(r.pool, r.evt_block_time): r.later_tick for r in found.collect()} == expected


def test_markouts_take_the_gain_at_the_later_price(spark):
    later = START + dt.timedelta(minutes=10)
    rows = [
        {"evt_block_time": START, "amount0": 100.0, "amount1": -90.0},
        {"evt_block_time": later, "tick": -1000, "amount0": None},
        {"evt_block_time": later, "tick": None, "pool": "q"},
    ]
    (row,) = markouts.pool_markouts(swap_rows(spark, rows)).collect()
    gain = 100 * 1.0001**-1000 - 90
    assert (row.pool, row.day, row.swaps, row.fee_usd) == ("p", START.date(), 1, 1.0)
    assert math.isclose(row.gain_usd, gain) and math.isclose(row.net_yield_per_dollar, gain / 100)


def test_prices_spread_from_stable_tokens_by_value(spark):
    # Token u follows the dollar. Token c is reached over a and over b, token x not at all, d one step later.
    trade = lambda t0, t1, a0, a1: {
        "evt_block_time": START, "pool": t0 + t1, "token0": t0, "token1": t1, "amount0": a0, "amount1": a1
    }
    rows = [
        trade("u", "a", 30.0, -10.0), trade("b", "u", -5.0, 10.0), trade("a", "c", 1.0, -1.0),
        trade("b", "c", -6.0, 4.0), trade("c", "d", 1.0, -2.0), trade("x", "y", 1.0, -1.0), trade("d", "y", 0.0, 1.0),
    ]
    published = [("U", START.date(), 1.02, ""), ("a", START.date(), 7.0, "")]
    daily = spark.createDataFrame(published, "contract_address string, day date, price double, blockchain string")
    found = prices.hourly_token_prices(swap_rows(spark, rows), daily).collect()
    c = 1.02 * (1 * 3 + 6 * 2) / 5
    expected = {"u": (1.02, 0), "a": (3.06, 1), "b": (2.04, 1), "c": (c, 2), "d": (c / 2, 3)}
    assert {r.token: (round(r.price, 9), r.hops) for r in found} == {t: (round(p, 9), h) for t, (p, h) in expected.items()}
    chosen = spark.createDataFrame([(" A ",)], "token string")
    assert {(r.token, r.price) for r in prices.hourly_token_prices(swap_rows(spark, rows), daily, chosen).collect() if not r.hops} == {("a", 7.0)}


def test_traded_tokens_differ_by_one_hop_at_most(spark):
    tables = load_tables(spark, table_folder("sf0.001"))
    swaps = yields.swap_yields(tables).checkpoint()
    hops = prices.hourly_token_prices(swaps, tables.token_prices_daily).select("token", "hour", "hops").checkpoint()
    trades = prices.hourly_trades(swaps).join(hops, ["token", "hour"], "left")
    both = trades.join(hops.select(F.col("token").alias("other"), "hour", F.col("hops").alias("others")), ["other", "hour"], "left")
    assert both.where("(hops is null) != (others is null) or abs(hops - others) > 1").isEmpty() and not both.isEmpty()


def test_budget_split_keeps_its_laws(spark):
    candidates = ranges.range_yields(yields.swap_yields(load_tables(spark, table_folder("sf0.001")))).checkpoint()
    smaller = {}
    for budget in (1.0, 1e4, 1e6, 1e12):
        rows = allocation.allocate_liquidity(candidates, budget).collect()
        assert math.isclose(sum(r.deposit_usd for r in rows), budget, rel_tol=1e-6)
        deposits = {(r.pool, r.low_tick): r.deposit_usd for r in rows}
        assert all(deposits[k] >= v * (1 - 1e-9) for k, v in smaller.items())
        marginal = [r.fee_usd * r.reserves_usd / (r.reserves_usd + r.deposit_usd) ** 2 for r in rows]
        others = [r.fee_usd / r.reserves_usd for r in candidates.collect() if r.fee_usd > 0 and (r.pool, r.low_tick) not in deposits]
        assert max(marginal) <= min(marginal) * (1 + 1e-6) and max(others, default=0) <= min(marginal) * (1 + 1e-6)
        smaller = deposits
    assert allocation.allocate_liquidity(candidates, 0.0).isEmpty()
    assert allocation.allocate_liquidity(candidates.limit(0)).isEmpty()


def test_rebalancing_moves_when_the_price_leaves_the_range(spark):
    # One swap per window: it drifts up, jumps up while yields rise, and falls far below.
    windows = [(0, 5, 1.0), (10, 15, 1.0), (50, 55, 3.0), (-90, -85, 1.0)]
    rows = [
        {"evt_block_time": START + dt.timedelta(minutes=30 * i), "tick": tick, "low_tick": low, "top_tick": low + 10, "fee_usd": fee}
        for i, (low, tick, fee) in enumerate(windows)
    ]
    found = {r.strategy: r for r in rebalancing.rebalancing_backtest(swap_rows(spark, rows)).collect()}

    def worth(low, top, tick):
        low, tick, top = (1.0001 ** (t / 2) for t in (low, min(max(tick, low), top), top))
        return (top - tick) / (top * tick) + tick - low

    near, far = 1 / worth(-10, 20, 5), 1 / worth(-100, 110, 5)
    assert {s: r.moves for s, r in found.items()} == {"narrow": 3, "wide": 1, "momentum": 3}
    # The jump leaves the narrow range, so only the second window pays; the wide range earns in every later one.
    assert math.isclose(found["narrow"].earned_usd, near * 1 / 1e6) and math.isclose(found["wide"].earned_usd, far * 5 / 1e6)
    assert math.isclose(found["wide"].left_usd, far * worth(-100, 110, -85))
    left = near * worth(-10, 20, 55)
    assert math.isclose(found["narrow"].left_usd, left / worth(40, 70, 55) * worth(40, 70, -85))
    upward = left / worth(-50, 160, 55)
    assert math.isclose(found["momentum"].left_usd, upward * worth(-50, 160, -85))
    assert math.isclose(found["momentum"].earned_usd, near * 1 / 1e6)


@pytest.mark.parametrize("cost", [0.0, 0.2, 1.0])
def test_hindsight_finds_the_best_of_all_choices(spark, cost):
    # Yields of three ranges in six windows, in eighths so that sums are exact; no range yields in the fourth one.
    windows = [(4, 1, 0), (0, 5, 0), (0, 4, 6), (0, 0, 0), (8, 0, 7), (1, 0, 9)]
    rows = [
        {"evt_block_time": START + dt.timedelta(minutes=30 * i), "low_tick": 10 * place, "top_tick": 10 * place + 10, "fee_usd": eighths / 8, "reserves_usd": 1.0}
        for i, window in enumerate(windows) for place, eighths in enumerate(window) if eighths
    ]
    unpriced = {"evt_block_time": START, "pool": "q", "fee_usd": None, "reserves_usd": None}
    found = {r.pool: r for r in rebalancing.hindsight_rebalancing(swap_rows(spark, [*rows, unpriced]), cost).collect()}

    def outcome(choice):
        moves = sum(now is not None and now != before for before, now in zip((None, *choice), choice))
        earned = sum(window[place] / 8 for window, place in zip(windows, choice) if place is not None)
        return earned - moves * cost, -moves, earned

    net, moves, earned = max(map(outcome, itertools.product((None, 0, 1, 2), repeat=len(windows))))
    assert (found["p"].moves, found["p"].earned) == (-moves, earned) and math.isclose(found["p"].net_earned, net)
    assert tuple(found["q"]) == ("q", 0, 0.0, 0.0)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_price_bands_beat_one_width_for_all_pools(spark, folder):
    swaps = yields.known_token_swaps(load_tables(spark, table_folder(folder))).where("tick is not null").checkpoint()
    bands = price_bands.price_band_forecast(swaps).toPandas()
    ticks = swaps.select("pool", "day", "tick").toPandas()
    before = price_bands.last_ticks_before(swaps).toPandas()
    known = ticks.merge(before, on=["pool", "day"])
    june = known[known.day >= dt.date(2024, 6, 1)].merge(bands, on=["pool", "day"], how="left")
    assert len(bands) == len(june[["pool", "day"]].drop_duplicates()) and (bands.low_tick <= bands.top_tick).all()

    def score(rows, low, top):
        return (top - low + 10 * ((low - rows.tick).clip(lower=0) + (rows.tick - top).clip(lower=0))).mean()

    past = known[known.day < dt.date(2024, 6, 1)]
    plain = lambda rows, half: score(rows, rows.last_tick - half, rows.last_tick + half)
    half = min((past.tick - past.last_tick).abs().unique(), key=lambda half: plain(past, half))
    assert score(june, june.low_tick, june.top_tick) <= plain(june, half)
