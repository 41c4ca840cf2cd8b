"""Scheduled jobs that keep stored tables current without full rebuilds.

Stores are Parquet tables partitioned by the UTC ``day`` of the event (the
window store by the day of the window start):

- ``swaps/``   the per-swap yield table, each day split further into buckets of
  pools, so that a change to some pools rewrites only their files
- ``keys/``    two hashes of every decided event's key, in buckets by the first
  one: a batch reads only the buckets that its own events fall in
- ``windows/`` the state of every non-empty 30-minute pool window (swap
  count, fee sum, reserve sum and count, least and greatest tick),
  incomplete windows included; the window yield table is derived from it
- ``pools/``   first and last day of each pool's complete windows, a row for
  every run that moved them: where a search for the latest windows has to look
- ``_marks/<job>`` the greatest ``ingest_time`` a job has processed
- ``_open`` batches whose swaps may be written but whose keys may not be

Each run handles feed rows landed after its mark, writes data first and the
mark last. New events are told from stored ones by key alone. The windows of
every day that a batch touches are then recomputed from the stored swaps, so a
batch that runs again changes nothing. A run stopped midway is simply rerun:
for batches left open, the swaps themselves say which events are stored.

A store has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import operator
import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield import session
from pocketyield.functions.timebuckets import ntz_literal, utc_day
from pocketyield.operators import dimensions, reports, rollup, yields
from pocketyield.operators.dedup import all_deliveries, first_deliveries, first_deliveries_in_place, normalize_events, repeated_events
from pocketyield.operators.joins import fits_broadcast, lookup_join
from pocketyield.plans.storage import append_table, balanced, read_if_exists, replace_partitions, write_table
from pocketyield.sources.schemas import SWAP_YIELD_COLUMNS, SWAP_YIELDS, WINDOW_YIELDS
from pocketyield.sources.tables import SwapTables

KEY = ["evt_tx_hash", "evt_index"]
SWAP_STORE = "swaps"
WINDOW_STORE = "windows"
KEY_STORE = "keys"
POOL_STORE = "pools"
POOL_BUCKETS, KEY_BUCKETS = 4, 16
SEARCH_DAYS = 7  # that the search for the latest windows reads first; each further step reads twice as many
SWAP_FOLDERS = ["day", "pools"]
STORED_SWAP_COLUMNS = [*SWAP_YIELD_COLUMNS, "batch", *SWAP_FOLDERS]
HASHES = ["key1", "key2"]


def _mark_path(store_dir: str, job: str) -> str:
    return os.path.join(store_dir, "_marks", job)


def read_mark(spark: SparkSession, store_dir: str, job: str) -> dt.datetime | None:
    """The last ``ingest_time`` processed by ``job``, or None before its first run."""
    marks = read_if_exists(spark, _mark_path(store_dir, job))
    if marks is None:
        return None
    row = marks.agg(F.max("mark")).first()
    return row[0] if row else None


def write_mark(spark: SparkSession, store_dir: str, job: str, mark: dt.datetime) -> None:
    """Record ``mark`` as processed by ``job`` (written after the data it covers)."""
    spark.createDataFrame([(mark,)], "mark timestamp_ntz").write.mode("overwrite").parquet(
        _mark_path(store_dir, job)
    )


def landed_after(swap_events: DataFrame, mark: dt.datetime | None) -> DataFrame:
    """Feed rows landed after ``mark`` (all rows when there is no mark yet)."""
    if mark is None:
        return swap_events
    return swap_events.where(F.col("ingest_time") > ntz_literal(mark))


def _days_of(df: DataFrame, column: str = "day") -> list[dt.date]:
    """Distinct days of a batch: at most one value per calendar day, small by construction."""
    return sorted(r[0] for r in df.select(column).distinct().collect() if r[0] is not None)


def batch_id(batch: DataFrame) -> int | None:
    """Identifier of a feed batch: microseconds since 1970 of its newest ``ingest_time``.

    The same batch replayed after a failure gets the same identifier, and
    batches landing later get larger ones. None for an empty batch.
    """
    row = batch.agg(F.max("ingest_time").alias("high")).select(
        F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', high)")
    ).first()
    return row[0] if row else None


def pool_bucket(pool: str = "pool") -> Column:
    """The part of a day's swaps that a pool belongs to (the same one for all events without a yield, which have no pool)."""
    return F.coalesce(F.pmod(F.xxhash64(pool), F.lit(POOL_BUCKETS)), F.lit(0)).cast("int").alias("pools")


def with_key_hashes(events: DataFrame) -> DataFrame:
    """Adds 128 bits of hashes that stand for an event's key, and the bucket they are stored in."""
    first = F.xxhash64(*KEY)
    return events.select("*", first.alias("key1"), F.xxhash64(F.lit(1), *KEY).alias("key2"), F.pmod(first, F.lit(KEY_BUCKETS)).alias("bucket"))


def _key_rows(swaps: DataFrame) -> DataFrame:
    return with_key_hashes(swaps.select(*KEY, "batch")).select(*HASHES, "batch", "bucket")


def _write_key_index(swaps: DataFrame, store_dir: str) -> None:
    write_table(_key_rows(swaps), os.path.join(store_dir, KEY_STORE), ["bucket"])


def _open_batches(spark: SparkSession, store_dir: str) -> list[int]:
    """Batches that stopped between their swaps and their keys; the next one that ends well closes them."""
    found = read_if_exists(spark, os.path.join(store_dir, "_open"))
    return [] if found is None else [r[0] for r in found.collect()]


def _set_open_batches(spark: SparkSession, store_dir: str, batches: list[int]) -> None:
    spark.createDataFrame([(b,) for b in batches], "batch bigint").write.mode("overwrite").parquet(os.path.join(store_dir, "_open"))


def stored_keys(events: DataFrame, store_dir: str) -> DataFrame | None:
    """Hashes of the decided events in the buckets that ``events`` (with hashes) fall in; None for an empty store."""
    spark = events.sparkSession
    stored = read_if_exists(spark, os.path.join(store_dir, SWAP_STORE))
    if stored is None:
        return None
    index = read_if_exists(spark, os.path.join(store_dir, KEY_STORE))
    if index is None:
        _write_key_index(stored, store_dir)
        index = spark.read.parquet(os.path.join(store_dir, KEY_STORE))
    buckets = [r[0] for r in events.select("bucket").distinct().collect()]
    index, unsure = index.where(F.col("bucket").isin(buckets)), _open_batches(spark, store_dir)
    if not unsure:
        return index.select(*HASHES)
    kept = with_key_hashes(stored.where(F.col("batch").isin(unsure)).select(*KEY))
    return index.where(~F.col("batch").isin(unsure)).select(*HASHES).unionByName(kept.select(*HASHES))


def _already_stored(feed: DataFrame, store_dir: str) -> DataFrame | None:
    """Key hashes of the stored events that ``feed`` delivers again; None for an empty store."""
    keys = with_key_hashes(normalize_events(feed.select(*KEY)))
    stored = stored_keys(keys, store_dir)
    if stored is None:
        return None
    # The keys look up the stored ones, which are scanned but not shuffled when the batch is small.
    small = fits_broadcast(keys.select(*HASHES), session.broadcast_max_rows(feed.sparkSession))
    known = lookup_join(stored, keys.select(*HASHES).distinct(), HASHES, "left_semi", small=small, skewed_keys=False)
    return known.checkpoint(eager=True)


def merge_new_swaps(
    tables: SwapTables, feed: DataFrame, store_dir: str, batch: int, rule: str = "compat"
) -> list[dt.date]:
    """Append the events of ``feed`` that are not yet stored, tagged with ``batch``.

    An event counts as stored by its key alone, whatever a later delivery says
    about its day or pool. Events without a yield (unknown pools or tokens) are
    stored as rows without a pool, so that they stay decided. Returns the days
    the feed touches, the same ones when a batch is run again.
    """
    repeated = repeated_events(feed).persist()  # read again by every scan of the feed
    try:
        _append_new_swaps(tables, feed, first_deliveries_in_place(feed, repeated), store_dir, batch, rule)
    finally:
        repeated.unpersist()
    return _days_of(feed.select(utc_day("evt_block_time").alias("day")))


def _append_new_swaps(
    tables: SwapTables, feed: DataFrame, events: DataFrame, store_dir: str, batch: int, rule: str
) -> None:
    """Write the yields and keys of those ``events``, the first deliveries of ``feed``, that are not yet stored."""
    spark = feed.sparkSession
    known = _already_stored(feed, store_dir)
    if known is not None:
        events = lookup_join(with_key_hashes(events), known, HASHES, "left_anti", skewed_keys=False)
    tag = F.lit(batch).cast("bigint").alias("batch")
    unfinished = sorted({*_open_batches(spark, store_dir), batch})
    _set_open_batches(spark, store_dir, unfinished)
    # Events move to their folders once, before the wide columns of the table exist, and nothing is staged.
    day, in_place = utc_day("evt_block_time").alias("day"), yields.lookups_fit_broadcast(tables)
    events = events.select(*yields.event_inputs())
    if in_place:
        events = balanced(events.select("*", day, pool_bucket("contract_address")), SWAP_FOLDERS).drop(*SWAP_FOLDERS)
    rows = yields.swap_yields(tables, rule, events=events, how="left").select("*", day, tag)
    decided = rows.withColumn("pool", F.when(F.col("token0").isNotNull(), F.col("pool"))).select("*", pool_bucket())
    decided = decided.select(*STORED_SWAP_COLUMNS)
    swap_path = os.path.join(store_dir, SWAP_STORE)
    append_table(decided if in_place else balanced(decided, SWAP_FOLDERS), swap_path, SWAP_FOLDERS)
    written = spark.read.parquet(swap_path).where(F.col("batch").isin(unfinished))
    append_table(balanced(_key_rows(written), ["bucket"]), os.path.join(store_dir, KEY_STORE), ["bucket"])
    _set_open_batches(spark, store_dir, [])


def _replace_window_days(swaps: DataFrame, store_dir: str, days: list[dt.date]) -> None:
    """Replace the window store's partitions for ``days`` by the state of these days' swaps.

    Each day also gets one row without a pool, so that a day left without
    swaps loses its old windows.
    """
    state = rollup.window_partials(swaps).withColumn("day", utc_day("evt_block_time"))
    marks = swaps.sparkSession.createDataFrame([(d,) for d in days], "day date")
    rows = state.unionByName(marks, allowMissingColumns=True)
    replace_partitions(rows, os.path.join(store_dir, WINDOW_STORE), ["day"], own_rows=False)
    _widen_pool_days(swaps.sparkSession, store_dir, days)


def _pool_days(spark: SparkSession, store_dir: str) -> DataFrame | None:
    """First and last day on which each pool has had complete windows: pool, first, last."""
    found = read_if_exists(spark, os.path.join(store_dir, POOL_STORE))
    return None if found is None else found.groupBy("pool").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def _new_pool_days(windows: DataFrame) -> DataFrame:
    day = utc_day("evt_block_time")
    return windows.groupBy("pool").agg(F.min(day).alias("first"), F.max(day).alias("last"))


def _write_pool_days(spark: SparkSession, store_dir: str) -> DataFrame:
    return write_table(_new_pool_days(stored_windows(spark, store_dir)).hint("rebalance"), os.path.join(store_dir, POOL_STORE))


def _widen_pool_days(spark: SparkSession, store_dir: str, days: list[dt.date]) -> None:
    """Take the stored windows of ``days`` into the pools' days; pools whose days stay as they are add no row."""
    known = _pool_days(spark, store_dir)
    if known is None:
        _write_pool_days(spark, store_dir)
        return
    known = known.withColumnsRenamed({"first": "_first", "last": "_last"})
    new = _new_pool_days(stored_windows(spark, store_dir, days)).join(known, "pool", "left")
    new = new.where(F.col("_last").isNull() | (F.col("first") < F.col("_first")) | (F.col("last") > F.col("_last")))
    append_table(new.select("pool", "first", "last").hint("rebalance"), os.path.join(store_dir, POOL_STORE))


def stored_snapshot(spark: SparkSession, store_dir: str) -> DataFrame:
    """Newest stored window of every pool, with the pair label, searched from the newest day backwards.

    Each step reads the days before the last one, twice as many as before, for
    the pools still without a window, and skips days on which none of them
    traded. Where all pools trade often, only the newest days are read.
    """
    if read_if_exists(spark, os.path.join(store_dir, WINDOW_STORE)) is None:
        return reports.latest_snapshot(stored_windows(spark, store_dir))
    known = _pool_days(spark, store_dir)
    waiting = (_write_pool_days(spark, store_dir) if known is None else known).checkpoint(eager=True)
    span, found = SEARCH_DAYS, []
    while (high := waiting.agg(F.max("last")).first()[0]) is not None:
        days = [high - dt.timedelta(days=i) for i in range(span)]
        windows = lookup_join(stored_windows(spark, store_dir, days), waiting.select("pool"), ["pool"], "left_semi", skewed_keys=False)
        found.append(reports.latest_snapshot(windows).checkpoint(eager=True))
        # A pool whose windows were all removed since is looked for until its first day.
        earlier = waiting.join(found[-1].select("pool"), "pool", "left_anti").where(F.col("first") < F.lit(days[-1]))
        waiting = earlier.withColumn("last", F.least("last", F.lit(days[-1] - dt.timedelta(days=1)))).checkpoint(eager=True)
        span *= 2
    return reduce(DataFrame.unionByName, found) if found else reports.latest_snapshot(stored_windows(spark, store_dir))


def refresh_windows(spark: SparkSession, store_dir: str, days: list[dt.date]) -> None:
    """Recompute the windows of ``days`` from the stored swaps; running it again changes nothing."""
    if days:
        stored = spark.read.parquet(os.path.join(store_dir, SWAP_STORE))
        _replace_window_days(stored.where(F.col("day").isin(days) & F.col("pool").isNotNull()).drop(*SWAP_FOLDERS), store_dir, days)


def incremental_swap_yields(tables: SwapTables, store_dir: str, rule: str = "compat") -> DataFrame:
    """One scheduled run: merge rows landed since the last run into the per-swap store; return the store."""
    spark = tables.swap_events.sparkSession
    job = "swap_yields"
    feed = landed_after(tables.swap_events, read_mark(spark, store_dir, job))
    high = feed.agg(F.max("ingest_time")).first()[0]
    if high is not None:
        merge_new_swaps(tables, feed, store_dir, batch_id(feed), rule)
        write_mark(spark, store_dir, job, high)
    return stored_swaps(spark, store_dir)


def stored_swaps(spark: SparkSession, store_dir: str) -> DataFrame:
    """The per-swap store in the per-swap table's columns (empty before the first run)."""
    stored = read_if_exists(spark, os.path.join(store_dir, SWAP_STORE))
    if stored is None:
        return spark.createDataFrame([], SWAP_YIELDS)
    return stored.where(F.col("pool").isNotNull()).select(*SWAP_YIELD_COLUMNS)


def stored_windows(spark: SparkSession, store_dir: str, days: list[dt.date] | None = None) -> DataFrame:
    """The complete windows of the window store (empty before the first run), of some days only if given."""
    stored = read_if_exists(spark, os.path.join(store_dir, WINDOW_STORE))
    if stored is None:
        return spark.createDataFrame([], WINDOW_YIELDS)
    if days is not None:
        stored = stored.where(F.col("day").isin(days))
    state = stored.where(F.col("pool").isNotNull()).select(*rollup.PARTIAL_COLUMNS)
    return rollup.complete_windows(rollup.finish_partials(state))


def incremental_window_yields(tables: SwapTables, store_dir: str, rule: str = "compat") -> DataFrame:
    """One scheduled run: bring the windows of newly landed swaps up to date; return the window table.

    New rows are merged into this store's per-swap table by event key (so a
    repeat never counts), and the windows of the days they touch are
    recomputed from that table. A run that stops early leaves its mark
    unwritten; the next run then covers its rows again, with any that landed
    since. ``store_dir`` must belong to this job alone.
    """
    spark = tables.swap_events.sparkSession
    job = "window_yields"
    feed = landed_after(tables.swap_events, read_mark(spark, store_dir, job))
    high = feed.agg(F.max("ingest_time")).first()[0]
    if high is not None:
        days = merge_new_swaps(tables, feed, store_dir, batch_id(feed), rule)
        refresh_windows(spark, store_dir, days)
        write_mark(spark, store_dir, job, high)
    return stored_windows(spark, store_dir)


def backfill_window_yields(
    tables: SwapTables, store_dir: str, first_day: dt.date, last_day: dt.date, rule: str = "compat"
) -> DataFrame:
    """Rebuild the window store for UTC days ``first_day..last_day`` only; return those days' window rows."""
    spark = tables.swap_events.sparkSession
    days = [first_day + dt.timedelta(days=i) for i in range((last_day - first_day).days + 1)]
    if not days:
        return spark.createDataFrame([], WINDOW_YIELDS)
    start = ntz_literal(first_day)
    end = ntz_literal(last_day + dt.timedelta(days=1))
    in_range = (F.col("evt_block_time") >= start) & (F.col("evt_block_time") < end)
    # A later delivery may name another time, so the first one of each event decides.
    events = first_deliveries(all_deliveries(tables.swap_events, tables.swap_events.where(in_range))).where(in_range)
    _replace_window_days(yields.swap_yields(tables, rule, events=events), store_dir, days)
    return stored_windows(spark, store_dir, days)


def build_stores(tables: SwapTables, store_dir: str, rule: str = "compat") -> None:
    """Full build of the per-swap, key and window stores (replaces them)."""
    day, batch = utc_day("evt_block_time").alias("day"), F.lit(0).cast("bigint").alias("batch")
    swaps = yields.swap_yields(tables, rule).select("*", batch, day, pool_bucket())
    stored = write_table(swaps, os.path.join(store_dir, SWAP_STORE), SWAP_FOLDERS)
    _write_key_index(stored, store_dir)
    state = rollup.window_partials(stored.drop(*SWAP_FOLDERS)).withColumn("day", utc_day("evt_block_time"))
    write_table(state, os.path.join(store_dir, WINDOW_STORE), ["day"])
    _write_pool_days(stored.sparkSession, store_dir)


def changed_token_days(previous_prices: DataFrame, current_prices: DataFrame) -> DataFrame:
    """(token, day) pairs whose USD price was added, changed or removed."""
    old = dimensions.daily_prices(previous_prices).withColumnRenamed("price", "_old")
    new = dimensions.daily_prices(current_prices).withColumnRenamed("price", "_new")
    both = old.join(new, ["token", "day"], "full_outer")
    return both.where(~F.col("_old").eqNullSafe(F.col("_new"))).select("token", "day").distinct()


def _affected_folders(tables: SwapTables, changed: DataFrame) -> dict[dt.date, list[int]]:
    """Per day, the buckets of pools that trade a token whose price changed: at most POOL_BUCKETS values a day."""
    pools = dimensions.normalize_pools(tables.pool_created)
    traded = pools.select(pool_bucket(), F.explode(F.array("token0", "token1")).alias("token")).distinct()
    found = traded.join(changed, "token").groupBy("day").agg(F.collect_set("pools").alias("pools"))
    return {r.day: sorted(r.pools) for r in found.collect()}


def reprice_after_price_update(
    tables: SwapTables, store_dir: str, previous_prices: DataFrame
) -> DataFrame:
    """Refresh stored swaps and windows on days whose prices changed; return the window table.

    Repricing needs no raw events: stored rows keep reserves and fees in whole
    tokens, so only prices and USD columns are recomputed. Files of other days,
    and of pool buckets without an affected pool, are neither read nor written.
    """
    spark = tables.swap_events.sparkSession
    folders = _affected_folders(tables, changed_token_days(previous_prices, tables.token_prices_daily))
    if folders:
        swap_path = os.path.join(store_dir, SWAP_STORE)
        days_of: dict[tuple[int, ...], list[dt.date]] = {}
        for day, buckets in folders.items():
            days_of.setdefault(tuple(buckets), []).append(day)
        affected = [F.col("day").isin(days) & F.col("pools").isin(*buckets) for buckets, days in days_of.items()]
        stored = spark.read.parquet(swap_path).where(reduce(operator.or_, affected))
        price_columns = [
            "token0_price",
            "token1_price",
            "token0_reserve_usd",
            "token1_reserve_usd",
            "fee0_usd",
            "fee1_usd",
            "fee_usd",
            "reserves_usd",
            "yield_per_dollar",
        ]
        base = stored.where(F.col("pool").isNotNull()).drop(*price_columns)
        repriced = yields.with_usd_values(yields.with_day_prices(base, tables.token_prices_daily))
        without_yield = stored.where(F.col("pool").isNull())
        rows = repriced.select(*STORED_SWAP_COLUMNS).unionByName(without_yield.select(*STORED_SWAP_COLUMNS))
        replace_partitions(rows, swap_path, SWAP_FOLDERS)
        refresh_windows(spark, store_dir, sorted(folders))
    return stored_windows(spark, store_dir)
