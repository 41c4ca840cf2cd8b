"""Per-swap yields on hand-checked cases, and tick-range laws over many ticks."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pocketyield.functions import ticks
from pocketyield.operators import yields

from hand_tables import POOL_AB, POOL_UW, POOL_XB, POOL_ZZ


def rows_by_index(df):
    return {r["evt_index"]: r for r in df.collect()}


def close(a, b, rel=1e-9):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=rel, abs_tol=1e-12)


# Expected: (range, fee_usd, reserves_usd, yield), reserves from 60-digit decimal arithmetic.
EXPECTED = {
    1: ((0, 60), 6.0, 5995.20946271, 1.000799061e-3),
    2: ((-60, 0), 3.0, 5995.20946271, 5.003995304e-4),
    3: ((-120, -60), 0.6, 5972.76560920, 1.004559762e-4),
    4: ((0, 60), 0.6, 0.0, None),
    5: ((0, 60), None, None, None),
    6: ((0, 60), 6.0, None, None),
    7: ((200000, 200010), 5.0, 223593.872265, 2.236197240e-5),
}


def test_hand_cases_compat(hand):
    out = rows_by_index(yields.swap_yields(hand))
    assert set(out) == set(EXPECTED), "unknown pools and tokens are dropped, the repeat counts once"
    for n, (rng, fee, reserves, yld) in EXPECTED.items():
        r = out[n]
        assert (r["low_tick"], r["top_tick"]) == rng
        assert close(r["fee_usd"], fee)
        assert close(r["reserves_usd"], reserves, 1e-9) if reserves else r["reserves_usd"] == reserves
        assert close(r["yield_per_dollar"], yld, 1e-8)


def test_addresses_are_canonical(hand):
    out = yields.swap_yields(hand).collect()
    assert {r["pool"] for r in out} == {POOL_AB, POOL_UW}
    assert all(r["evt_tx_hash"] == r["evt_tx_hash"].lower() for r in out)
    assert all(r["token0"] == r["token0"].lower() for r in out)
    assert POOL_XB not in {r["pool"] for r in out} and POOL_ZZ not in {r["pool"] for r in out}


def test_floor_rule_moves_only_negative_multiples(hand):
    compat = rows_by_index(yields.swap_yields(hand, rule="compat"))
    floor = rows_by_index(yields.swap_yields(hand, rule="floor"))
    assert (floor[3]["low_tick"], floor[3]["top_tick"]) == (-60, 0)
    assert close(floor[3]["reserves_usd"], 6008.70812548)
    assert close(floor[3]["yield_per_dollar"], 9.985507491e-5, 1e-8)
    for n in EXPECTED:
        if n != 3:
            assert floor[n]["low_tick"] == compat[n]["low_tick"]


def test_missing_price_never_counts_as_zero(hand):
    out = rows_by_index(yields.swap_yields(hand))
    assert out[5]["token0_price"] is None and out[5]["fee0_usd"] is None
    assert out[6]["fee1_usd"] == pytest.approx(6.0) and out[6]["fee0_usd"] == 0.0
    assert out[6]["token0_reserve_usd"] is None


def test_first_delivery_wins(hand, spark):
    events = yields.events_by_pool(hand.swap_events)
    assert events.count() == 9
    first = events.where(F.col("evt_index") == 1).first()
    assert first["ingest_time"].hour == 0


@pytest.mark.parametrize("spacing", [1, 10, 60, 200])
def test_tick_range_laws(spark, spacing):
    df = spark.range(-1000, 1001).select(F.col("id").cast("int").alias("tick"), F.lit(spacing).alias("s"))
    for rule in ("compat", "floor"):
        low, top = ticks.tick_range(F.col("tick"), F.col("s"), rule)
        rows = df.select("tick", low.alias("low"), top.alias("top")).collect()
        for r in rows:
            t, lo, hi = r["tick"], r["low"], r["top"]
            assert hi - lo == spacing and lo % spacing == 0
            q = int(t / spacing)
            truncated = (q - 1) * spacing if t < 0 else q * spacing
            if rule == "compat":
                assert lo == truncated
            else:
                assert lo <= t < hi
                assert lo == truncated + (spacing if (t < 0 and t % spacing == 0) else 0)


def test_reserves_are_linear_in_liquidity(hand, spark):
    doubled = hand.with_swaps(hand.swap_events.withColumn("liquidity", (F.col("liquidity").cast("double") * 2).cast("decimal(38,0)").cast("string")))
    base = rows_by_index(yields.swap_yields(hand))
    twice = rows_by_index(yields.swap_yields(doubled))
    for n in (1, 2, 3, 7):
        assert close(twice[n]["token0_reserve"], 2 * base[n]["token0_reserve"], 1e-12)
        assert close(twice[n]["token1_reserve"], 2 * base[n]["token1_reserve"], 1e-12)
        assert close(twice[n]["yield_per_dollar"], base[n]["yield_per_dollar"] / 2, 1e-12)
        assert base[n]["token0_reserve"] >= 0 and base[n]["token1_reserve"] >= 0


def test_session_time_zone_does_not_move_days(hand, spark):
    before = sorted((r["evt_index"], r["token0_price"]) for r in yields.swap_yields(hand).collect())
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = sorted((r["evt_index"], r["token0_price"]) for r in yields.swap_yields(hand).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert before == after


def test_malformed_numbers_become_null_not_errors(hand, spark):
    bad = hand.swap_events.limit(1).withColumns(
        {"evt_index": F.lit(99).cast("bigint"), "amount0": F.lit("12x"), "liquidity": F.lit("n/a")}
    )
    out = rows_by_index(yields.swap_yields(hand.with_swaps(hand.swap_events.unionByName(bad))))
    assert out[99]["amount0"] is None and out[99]["fee0"] == 0.0 and out[99]["token0_reserve"] is None


def test_pools_of_the_tracking_list(hand):
    from pocketyield.operators.dimensions import tracked_pool_list

    out = yields.swap_yields(hand, pools=tracked_pool_list(hand.tracked_pools)).collect()
    assert {r["pool"] for r in out} == {POOL_AB}
    assert len(out) == 6
    assert POOL_UW


def test_large_dimension_fallback_gives_the_same_rows(spark, odd):
    from pocketyield import load_tables
    from pocketyield.operators import rollup

    from compare import assert_same

    tables = load_tables(spark, odd)
    broadcast = rollup.window_yields(yields.swap_yields(tables)).toPandas()
    spark.conf.set("pocketyield.broadcast.maxRows", "5")
    try:
        salted_plan = yields.swap_yields(tables)
        plan = salted_plan._jdf.queryExecution().executedPlan().toString()
        salted = rollup.window_yields(salted_plan).toPandas()
    finally:
        spark.conf.unset("pocketyield.broadcast.maxRows")
    assert "_salt" in plan
    assert_same(salted, broadcast)


def test_catalog_tables_read_like_files(spark, sf001):
    from pocketyield import load_tables
    from pocketyield.sources.tables import load_catalog_tables

    files = load_tables(spark, sf001)
    names = {}
    for name in ("swap_events", "pool_created", "erc20_tokens", "token_prices_daily"):
        getattr(files, name).createOrReplaceTempView(f"catalog_{name}")
        names[name] = f"catalog_{name}"
    catalog = load_catalog_tables(spark, **names)
    assert yields.swap_yields(catalog).count() == yields.swap_yields(files).count()


def test_zero_spacing_gives_null_range_not_an_error(spark):
    df = spark.createDataFrame([(-7, 0), (5, None), (-60, 60)], "tick int, s int")
    rows = df.select(*ticks.tick_range(F.col("tick"), F.col("s"), "compat")).collect()
    assert [tuple(r) for r in rows] == [(None, None), (None, None), (-120, -60)]
