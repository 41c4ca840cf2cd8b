"""Runnable jobs: one function per report or table, each taking a session and
the folder holding the raw tables (``<name>.parquet`` per table).

Jobs that write tables put them under the session's storage folder
(``pocketyield.storage.dir``, or ``<spark.checkpoint.dir>/pocketyield``) and
return what they stored. Everything else returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.functions import ticks
from pocketyield.functions.addresses import canonical
from pocketyield.operators import (
    allocation,
    analytics,
    daily,
    dedup,
    dimensions,
    graph,
    markouts,
    models,
    price_bands,
    prices,
    quality,
    ranges,
    rebalancing,
    reports,
    rollup,
    yields,
)
from pocketyield.operators.joins import lookup_join
from pocketyield.plans import files, incremental, refresh
from pocketyield.plans.storage import write_table
from pocketyield.session import storage_path
from pocketyield.sources.tables import load_tables
from pocketyield.streaming import alerts
from pocketyield.streaming import swaps as streaming

KEY = ["evt_tx_hash", "evt_index"]
PAIR = reports.DEFAULT_PAIR
BACKFILL_FIRST = dt.date(2024, 3, 1)
BACKFILL_LAST = dt.date(2024, 3, 31)


def _run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the storage root for one run of a stateful job."""
    return storage_path(spark, job, uuid.uuid4().hex)


# Dimensions -----------------------------------------------------------------


def normalize_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Pool dimension with canonical addresses."""
    return dimensions.normalize_pools(load_tables(spark, folder).pool_created)


def pool_token_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Pools with both tokens' symbols, decimals and the pair label."""
    t = load_tables(spark, folder)
    return dimensions.pool_token_metadata(t.pool_created, t.erc20_tokens)


# Feed cleaning and enrichment steps ------------------------------------------


def dedup_swap_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the deduplicated swap feed (earliest delivery per event, delivery count)."""
    return refresh.write_dedup_swap_events(load_tables(spark, folder), storage_path(spark, "dedup_swap_events"))


def filter_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Raw swap rows of the tracked pools, unchanged, repeats kept."""
    t = load_tables(spark, folder)
    listed = dimensions.tracked_pool_list(t.tracked_pools).withColumnRenamed("pool", "_pool")
    raw = t.swap_events.withColumn("_pool", canonical("contract_address"))
    return lookup_join(raw, listed, ["_pool"], "left_semi").drop("_pool")


def join_pools(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with its pool's fee tier, spacing and tokens."""
    t = load_tables(spark, folder)
    return yields.join_pools(t.swap_events, t.pool_created)


def join_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every event with pool attributes and both tokens' symbols and decimals."""
    t = load_tables(spark, folder)
    return yields.join_tokens(t.swap_events, t.pool_created, t.erc20_tokens)


def filter_known_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Events of known pools whose two tokens have decimals."""
    t = load_tables(spark, folder)
    return yields.filter_known_tokens(t.swap_events, t.pool_created, t.erc20_tokens)


def swap_day_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Known-token events with their UTC day and both tokens' USD prices that day."""
    t = load_tables(spark, folder)
    events = yields.events_by_pool(t.swap_events).select(*KEY, "pool", "evt_block_time")
    meta = dimensions.known_pools(t.pool_created, t.erc20_tokens).select("pool", "token0", "token1")
    known = lookup_join(events, meta, ["pool"], "inner")
    return yields.with_day_prices(known, t.token_prices_daily).select(
        *KEY, "pool", "day", "token0_price", "token1_price"
    )


def tick_price(spark: SparkSession, folder: str) -> DataFrame:
    """Every event's tick and the raw price it implies."""
    events = dedup.first_deliveries(load_tables(spark, folder).swap_events)
    return events.select(*KEY, "tick", ticks.tick_price(F.col("tick")).alias("price"))


def _tick_ranges(spark: SparkSession, folder: str, rule: str) -> DataFrame:
    t = load_tables(spark, folder)
    return yields.known_pool_swaps(t, rule).select(*KEY, "pool", "tick", "tickSpacing", "low_tick", "top_tick")


def tick_range_compat(spark: SparkSession, folder: str) -> DataFrame:
    """Tick range of each event under the compatible rule (negative exact multiples shift down)."""
    return _tick_ranges(spark, folder, "compat")


def tick_range_floor(spark: SparkSession, folder: str) -> DataFrame:
    """Tick range of each event as the half-open spacing bucket holding its tick."""
    return _tick_ranges(spark, folder, "floor")


def range_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and square-root prices at each event's tick and range ends."""
    priced = yields.with_range_prices(yields.known_pool_swaps(load_tables(spark, folder)))
    return priced.select(
        *KEY, "low_tick_price", "top_tick_price", "sqrt_price", "sqrt_low_tick_price", "sqrt_top_tick_price"
    )


def range_reserves(spark: SparkSession, folder: str) -> DataFrame:
    """Token amounts the active liquidity represents inside each event's range."""
    rows = yields.known_token_swaps(load_tables(spark, folder))
    return rows.select(*KEY, "liquidity", "token0_reserve", "token1_reserve")


def swap_fees(spark: SparkSession, folder: str) -> DataFrame:
    """Fee each event paid on its input leg, in whole tokens."""
    rows = yields.known_token_swaps(load_tables(spark, folder))
    return rows.select(*KEY, "amount0", "amount1", "fee_fraction", "fee0", "fee1")


def swap_usd_values(spark: SparkSession, folder: str) -> DataFrame:
    """USD reserves and fees of each event, by leg and in total."""
    rows = yields.valued_swaps(load_tables(spark, folder))
    return rows.select(
        *KEY, "token0_reserve_usd", "token1_reserve_usd", "fee0_usd", "fee1_usd", "fee_usd", "reserves_usd"
    )


# Per-swap and window tables ---------------------------------------------------


def swap_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the per-swap yield table."""
    return refresh.write_swap_yields(load_tables(spark, folder), storage_path(spark, "swap_yields"))


def window_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the 30-minute window yield table."""
    windows = rollup.window_yields(yields.swap_yields(load_tables(spark, folder)))
    return write_table(windows, storage_path(spark, "window_yields", refresh.WINDOW_TABLE))


def window_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-empty 30-minute pool window with its aggregates, incomplete ones included."""
    return rollup.window_aggregates(yields.swap_yields(load_tables(spark, folder)))


def hourly_pool_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Window yields per pool and UTC hour."""
    return daily.hourly_pool_yields(yields.swap_yields(load_tables(spark, folder)))


def daily_pool_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Window yields per pool and UTC day."""
    return daily.daily_pool_yields(yields.swap_yields(load_tables(spark, folder)))


def monthly_pool_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Yields per pool and calendar month, with the annualised figure."""
    return daily.monthly_pool_yields(yields.swap_yields(load_tables(spark, folder)))


def tracked_swap_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Per-swap yields of the tracked pools only."""
    t = load_tables(spark, folder)
    return yields.swap_yields(t, pools=dimensions.tracked_pool_list(t.tracked_pools))


def tracked_window_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Write per-swap and window tables for the tracked pools; return the window table."""
    return refresh.tracked_window_yields(load_tables(spark, folder), storage_path(spark, "tracked"))


def refresh_dashboard_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the dashboard's three tables; return the latest snapshot."""
    return refresh.refresh_dashboard_tables(load_tables(spark, folder), storage_path(spark, "dashboard"))


# Dashboard views --------------------------------------------------------------


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Newest surviving window of every pool."""
    return reports.latest_snapshot(rollup.window_yields(yields.swap_yields(load_tables(spark, folder))))


def _pair_swaps(spark: SparkSession, folder: str, pair: tuple[str, str]) -> DataFrame:
    t = load_tables(spark, folder)
    return yields.swap_yields(t, pools=reports.pair_pools(t, *pair))


def pair_windows(spark: SparkSession, folder: str, pair: tuple[str, str] = PAIR) -> DataFrame:
    """Window history of one token pair, all fee tiers."""
    return reports.pair_windows(rollup.window_yields(_pair_swaps(spark, folder, pair)))


def pair_swaps(spark: SparkSession, folder: str, pair: tuple[str, str] = PAIR) -> DataFrame:
    """Every swap of one token pair with its total USD fee."""
    return reports.pair_swaps(_pair_swaps(spark, folder, pair))


def swap_fee_series(spark: SparkSession, folder: str, pair: tuple[str, str] = PAIR) -> DataFrame:
    """USD fee per swap of one pair, in time order."""
    return reports.swap_fee_series(_pair_swaps(spark, folder, pair))


def sampled_swap_fee_series(
    spark: SparkSession, folder: str, pair: tuple[str, str] = PAIR, fraction: float = 0.01
) -> DataFrame:
    """Bernoulli sample of one pair's fee series, in time order."""
    return reports.sampled_swap_fee_series(_pair_swaps(spark, folder, pair), fraction)


def window_metric_series(spark: SparkSession, folder: str, pair: tuple[str, str] = PAIR) -> DataFrame:
    """Long-form fee, reserves and yield series of one pair's windows."""
    return reports.window_metric_series(rollup.window_yields(_pair_swaps(spark, folder, pair)))


# Ranges, daily reports and signals --------------------------------------------


def range_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Yield per dollar per pool and tick range over the period."""
    return ranges.range_yields(yields.swap_yields(load_tables(spark, folder)))


def above_average_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Tick ranges paying more than their pool's average range."""
    return ranges.above_average_ranges(range_yields(spark, folder))


def top_ranges(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The k best-paying tick ranges of every pool."""
    return ranges.top_ranges(range_yields(spark, folder), k)


def range_width_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Fee a one-dollar position of several widths around each day's opening tick would have earned.

    The per-swap rows feed two branches (opening ticks and earnings), so their
    narrow columns are checkpointed once instead of deduplicating the feed twice.
    """
    columns = [
        "evt_tx_hash", "evt_index", "pool", "evt_block_time", "tick", "tickSpacing", "liquidity", "fee_usd",
        "decimals0", "decimals1", "token0_price", "token1_price",
    ]
    swaps = yields.swap_yields(load_tables(spark, folder)).select(*columns).checkpoint(eager=True)
    return ranges.range_width_backtest(swaps)


def tick_liquidity_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Swaps and active liquidity per pool and tick range."""
    return ranges.tick_liquidity_profile(yields.swap_yields(load_tables(spark, folder)))


def fee_tier_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Fee tiers of each token pair ranked by daily yield."""
    return daily.fee_tier_comparison(yields.swap_yields(load_tables(spark, folder)))


def pool_leaderboard(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Top pools of each day by daily yield."""
    return daily.pool_leaderboard(daily_pool_yields(spark, folder), k)


def pool_volume_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily USD input volume, swaps and fees per pool."""
    return daily.pool_volume_usd(yields.valued_swaps(load_tables(spark, folder)))


def token_fee_income(spark: SparkSession, folder: str) -> DataFrame:
    """Daily USD fees paid in each token."""
    return daily.token_fee_income(yields.swap_yields(load_tables(spark, folder)))


def yield_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing 24-hour trend of window yield and mid tick."""
    return analytics.yield_momentum(rollup.window_yields(yields.swap_yields(load_tables(spark, folder))))


def window_yield_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Each window's yield change against its pool's previous window."""
    return analytics.window_yield_changes(rollup.window_yields(yields.swap_yields(load_tables(spark, folder))))


def yield_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate per-pool percentiles of per-swap yield."""
    return analytics.yield_quantiles_approx(yields.swap_yields(load_tables(spark, folder)))


def window_yield_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate daily cross-pool percentiles of window yield."""
    windows = rollup.window_yields(yields.swap_yields(load_tables(spark, folder)))
    return analytics.window_yield_quantiles_approx(windows)


def approx_distinct_recipients(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct recipients per known pool and day."""
    t = load_tables(spark, folder)
    events = yields.events_by_pool(t.swap_events).select(*KEY, "pool", "evt_block_time", "recipient")
    pools = dimensions.normalize_pools(t.pool_created).select("pool")
    return analytics.approx_distinct_recipients(lookup_join(events, pools, ["pool"], "left_semi"))


def yield_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-window yield forecasts for June windows."""
    return models.yield_forecast(rollup.window_yields(yields.swap_yields(load_tables(spark, folder))))


def yield_trend_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each pool's daily yield rises the next day, for June days."""
    return models.yield_trend_classifier(daily_pool_yields(spark, folder))


# What providers really earn ------------------------------------------------------


def pool_markouts(spark: SparkSession, folder: str, delay: dt.timedelta = markouts.DELAY) -> DataFrame:
    """Fees less losses to later prices, per pool and day."""
    return markouts.pool_markouts(yields.swap_yields(load_tables(spark, folder)), delay)


def hourly_token_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly USD price of every token that trades can link to a stable one."""
    t = load_tables(spark, folder)
    return prices.hourly_token_prices(yields.swap_yields(t), t.token_prices_daily)


def price_mismatch_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each pool trades from the published prices, per day."""
    return prices.price_mismatch_report(yields.swap_yields(load_tables(spark, folder)))


def allocate_liquidity(spark: SparkSession, folder: str, budget: float = allocation.BUDGET) -> DataFrame:
    """The split of a budget over all pools' tick ranges that would have earned the most fees."""
    return allocation.allocate_liquidity(range_yields(spark, folder), budget)


def rebalancing_backtest(
    spark: SparkSession, folder: str, narrow: int = rebalancing.NARROW, wide: int = rebalancing.WIDE
) -> DataFrame:
    """Moves, fees and worth of narrow, wide and momentum positions in every pool."""
    return rebalancing.rebalancing_backtest(yields.swap_yields(load_tables(spark, folder)), narrow, wide)


def hindsight_rebalancing(spark: SparkSession, folder: str, cost: float = rebalancing.MOVE_COST) -> DataFrame:
    """What perfect rebalancing would have earned in every pool after costs."""
    return rebalancing.hindsight_rebalancing(yields.swap_yields(load_tables(spark, folder)), cost)


def range_lifetimes(spark: SparkSession, folder: str) -> DataFrame:
    """Share of ranges of a given width that the price doesn't leave within 1, 7 and 30 days, per pool."""
    return price_bands.range_lifetimes(yields.known_token_swaps(load_tables(spark, folder)))


def price_band_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Band of ticks that each pool's trading is expected to stay in, for every day from June on."""
    return price_bands.price_band_forecast(yields.known_token_swaps(load_tables(spark, folder)))


def round_trip_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each pool's daily volume that the same traders bought and sold back."""
    return daily.round_trip_volume(yields.known_token_swaps(load_tables(spark, folder)))


# Graph -----------------------------------------------------------------------


def price_reachable_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest pool hops from every token to a priced token."""
    t = load_tables(spark, folder)
    return graph.price_reachable_tokens(t.pool_created, t.erc20_tokens, t.token_prices_daily)


def token_pair_components(spark: SparkSession, folder: str) -> DataFrame:
    """Connected groups of tokens linked by pools."""
    t = load_tables(spark, folder)
    return graph.token_pair_components(t.pool_created, t.erc20_tokens)


# Quality reports ---------------------------------------------------------------


def validate_swap_events(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean events and quarantined rows with reasons; return the quarantine."""
    return refresh.validate_swap_events(load_tables(spark, folder), storage_path(spark, "validated"))


def swap_coverage_report(spark: SparkSession, folder: str) -> DataFrame:
    """How many events of every feed address reach each stage."""
    return quality.swap_coverage_report(load_tables(spark, folder))


def price_coverage_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Token-days swaps needed a price for that the price table lacks."""
    return daily.price_coverage_gaps(yields.swap_yields(load_tables(spark, folder)))


def unknown_pool_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Feed addresses without a pool creation record."""
    t = load_tables(spark, folder)
    return quality.unknown_pool_addresses(t.swap_events, t.pool_created)


def late_arrival_report(spark: SparkSession, folder: str, limit_seconds: float = 3600.0) -> DataFrame:
    """Per block-time day: late and repeated deliveries."""
    return quality.late_arrival_report(load_tables(spark, folder).swap_events, limit_seconds)


# Files, stores and streams -------------------------------------------------------


def export_swap_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export per-swap yields as CSV folders per pair and pool; return rows per folder."""
    rows = yields.swap_yields(load_tables(spark, folder))
    return files.export_swap_files(rows, storage_path(spark, "exports", "swaps"))


def export_window_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export window yields as CSV folders per pair and pool; return windows per folder."""
    windows = rollup.window_yields(yields.swap_yields(load_tables(spark, folder)))
    return files.export_window_files(windows, storage_path(spark, "exports", "windows"))


def rollup_swap_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export per-swap CSV files, then roll the folder tree up into 30-minute windows."""
    out = _run_dir(spark, "swap_files")
    files.export_swap_files(yields.swap_yields(load_tables(spark, folder)), out)
    return files.rollup_swap_files(spark, out)


def latest_snapshot_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export window CSV files, then read the latest window of every pool from them."""
    out = _run_dir(spark, "window_files")
    windows = rollup.window_yields(yields.swap_yields(load_tables(spark, folder)))
    files.export_window_files(windows, out)
    return files.latest_snapshot_from_files(spark, out)


def backfill_window_yields(
    spark: SparkSession, folder: str, first_day: dt.date = BACKFILL_FIRST, last_day: dt.date = BACKFILL_LAST
) -> DataFrame:
    """Rebuild a day range of the stored windows from the feed, other days left alone; return those days' windows."""
    return incremental.backfill_window_yields(load_tables(spark, folder), storage_path(spark, "backfill"), first_day, last_day)


def streaming_swap_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-swap stream over the feed; return the stored per-swap table."""
    t = load_tables(spark, folder)
    run = _run_dir(spark, "stream_swaps")
    stream = streaming.swap_event_stream(spark, folder)
    return streaming.streaming_swap_yields(t, stream, run, os.path.join(run, "_checkpoint"))


def streaming_window_yields(spark: SparkSession, folder: str) -> DataFrame:
    """Run the window stream over the feed; return the stored window table."""
    t = load_tables(spark, folder)
    run = _run_dir(spark, "stream_windows")
    stream = streaming.swap_event_stream(spark, folder)
    return streaming.streaming_window_yields(t, stream, run, os.path.join(run, "_checkpoint"))


def streaming_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Run the window stream keeping the latest snapshot current; return the snapshot."""
    t = load_tables(spark, folder)
    run = _run_dir(spark, "stream_snapshot")
    stream = streaming.swap_event_stream(spark, folder)
    return streaming.streaming_latest_snapshot(t, stream, run, os.path.join(run, "_checkpoint"))


def streaming_range_alerts(spark: SparkSession, folder: str, half_width: int = alerts.HALF_WIDTH) -> DataFrame:
    """Run the alert stream over the feed; return every moment at which a pool's price left its range."""
    run = _run_dir(spark, "stream_alerts")
    stream = streaming.swap_event_stream(spark, folder)
    pools = load_tables(spark, folder).pool_created
    return alerts.streaming_range_alerts(pools, stream, run, os.path.join(run, "_checkpoint"), half_width)


def incremental_swap_yields(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run of the per-swap merge over everything landed; return the store."""
    return incremental.incremental_swap_yields(load_tables(spark, folder), storage_path(spark, "incremental_swaps"))


def incremental_window_yields(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run of the window merge over everything landed; return the window table."""
    return incremental.incremental_window_yields(load_tables(spark, folder), storage_path(spark, "incremental_windows"))


def incremental_latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """One scheduled run of the window merge, then the newest window of every pool, read from the newest days."""
    store = storage_path(spark, "incremental_windows")
    incremental.incremental_window_yields(load_tables(spark, folder), store)
    return incremental.stored_snapshot(spark, store)
