"""Incremental merges, backfills, repricing, CSV round trips and streams end up
equal to the batch tables, whatever the sequence of runs and restarts."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from pocketyield import load_tables
from pocketyield.functions.timebuckets import ntz_literal
from pocketyield.operators import dedup, dimensions, reports, rollup, yields
from pocketyield.plans import files, incremental
from pocketyield.streaming import swaps as streaming

from compare import assert_same
from hand_tables import POOL_AB, build_hand_tables

CUTOFFS = [dt.datetime(2024, 2, 1), dt.datetime(2024, 3, 15), dt.datetime(2024, 5, 20)]


def landed(tables, cutoff):
    return tables.with_swaps(tables.swap_events.where(F.col("ingest_time") <= ntz_literal(cutoff)))


def same_rows(left, right, ordered=False):
    assert_same(left.toPandas(), right.select(*left.columns).toPandas(), ordered=ordered)


@pytest.fixture(scope="module")
def odd_tables(spark, odd):
    return load_tables(spark, odd)


def test_incremental_swaps_equal_batch_after_runs_and_restarts(spark, odd_tables, scratch_dir):
    for cutoff in CUTOFFS:
        incremental.incremental_swap_yields(landed(odd_tables, cutoff), scratch_dir)
    # A rerun over the same landing, then one after a stop between data and mark.
    incremental.incremental_swap_yields(landed(odd_tables, CUTOFFS[-1]), scratch_dir)
    batch = landed(odd_tables, dt.datetime(2024, 6, 10))
    feed = batch.swap_events.where(F.col("ingest_time") > ntz_literal(CUTOFFS[-1]))
    incremental.merge_new_swaps(batch, feed, scratch_dir, incremental.batch_id(feed))
    stored = incremental.incremental_swap_yields(odd_tables, scratch_dir)
    expected = yields.swap_yields(odd_tables)
    assert stored.count() == stored.select("evt_tx_hash", "evt_index").distinct().count()
    same_rows(expected, stored)


def test_incremental_windows_equal_batch(spark, odd_tables, scratch_dir):
    for cutoff in CUTOFFS:
        incremental.incremental_window_yields(landed(odd_tables, cutoff), scratch_dir)
    stored = incremental.incremental_window_yields(odd_tables, scratch_dir)
    same_rows(rollup.window_yields(yields.swap_yields(odd_tables)), stored)
    same_rows(reports.latest_snapshot(rollup.window_yields(yields.swap_yields(odd_tables))), incremental.stored_snapshot(spark, scratch_dir))


def test_reprice_equals_fresh_build(spark, odd_tables, scratch_dir):
    prices = odd_tables.token_prices_daily
    earlier = prices.where(F.col("day") != F.lit(dt.date(2024, 6, 30))).withColumn(
        "price", F.when(F.col("day") == F.lit(dt.date(2024, 3, 3)), F.col("price") * 1.5).otherwise(F.col("price"))
    )
    incremental.build_stores(odd_tables.with_prices(earlier), scratch_dir)
    swap_path = os.path.join(scratch_dir, incremental.SWAP_STORE)
    untouched_before = sorted(os.listdir(os.path.join(swap_path, "day=2024-01-05")))
    windows = incremental.reprice_after_price_update(odd_tables, scratch_dir, earlier)
    fresh = yields.swap_yields(odd_tables)
    same_rows(rollup.window_yields(fresh), windows)
    same_rows(fresh, incremental.stored_swaps(spark, scratch_dir))
    assert sorted(os.listdir(os.path.join(swap_path, "day=2024-01-05"))) == untouched_before


def test_backfill_rewrites_only_its_days(spark, odd_tables, scratch_dir):
    incremental.build_stores(odd_tables, scratch_dir)
    window_path = os.path.join(scratch_dir, incremental.WINDOW_STORE)
    outside_before = sorted(os.listdir(os.path.join(window_path, "day=2024-02-10")))
    out = incremental.backfill_window_yields(odd_tables, scratch_dir, dt.date(2024, 3, 1), dt.date(2024, 3, 31))
    expected = rollup.window_yields(yields.swap_yields(odd_tables)).where(
        (F.col("evt_block_time") >= ntz_literal(dt.datetime(2024, 3, 1)))
        & (F.col("evt_block_time") < ntz_literal(dt.datetime(2024, 4, 1)))
    )
    same_rows(expected, out)
    assert sorted(os.listdir(os.path.join(window_path, "day=2024-02-10"))) == outside_before
    empty = incremental.backfill_window_yields(odd_tables, scratch_dir, dt.date(2024, 3, 2), dt.date(2024, 3, 1))
    assert empty.count() == 0


def test_swap_files_round_trip(spark, odd_tables, scratch_dir):
    swaps = yields.swap_yields(odd_tables)
    counts = files.export_swap_files(swaps, scratch_dir)
    assert counts.agg(F.sum("swaps")).first()[0] == swaps.count()
    read_back = files.read_swap_files(spark, scratch_dir)
    assert read_back.select("source_file").distinct().count() >= counts.count()
    same_rows(rollup.window_yields(swaps), files.rollup_swap_files(spark, scratch_dir))
    symbols = {r["symbol0"] for r in read_back.select("symbol0").distinct().collect()}
    originals = {r["symbol0"] for r in swaps.select("symbol0").distinct().collect()}
    assert symbols == originals, "padded, non-ASCII and NA symbols survive the CSV text"


def test_window_files_round_trip(spark, odd_tables, scratch_dir):
    windows = rollup.window_yields(yields.swap_yields(odd_tables))
    counts = files.export_window_files(windows, scratch_dir)
    assert counts.agg(F.sum("windows")).first()[0] == windows.count()
    same_rows(reports.latest_snapshot(windows), files.latest_snapshot_from_files(spark, scratch_dir))
    some_file = next(
        os.path.join(root, f) for root, _, names in os.walk(scratch_dir) for f in names if f.endswith(".csv")
    )
    lines = open(some_file, encoding="utf-8").read().splitlines()
    assert lines[0].startswith("evt_block_time,")
    times = [ln.split(",")[0] for ln in lines[1:]]
    assert times == sorted(times) and "T" not in times[0]


def test_unparseable_time_fails_the_rollup(spark, hand, scratch_dir):
    files.export_swap_files(yields.swap_yields(hand), scratch_dir)
    victim = next(os.path.join(r, f) for r, _, names in os.walk(scratch_dir) for f in names if f.endswith(".csv"))
    lines = open(victim, encoding="utf-8").read().splitlines()
    # Made-up corruption for the test: a block time that is not a time.
    lines[1] = "yesterday" + lines[1][lines[1].index(","):]
    with open(victim, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    with pytest.raises(Exception):
        files.rollup_swap_files(spark, scratch_dir).collect()


def test_ticks_written_as_decimals_and_inf_read_back(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "pair=NA_B", "pool=0xabc")
    os.makedirs(folder)
    # Made-up window file in the layout an older pandas export wrote.
    with open(os.path.join(folder, "part-0.csv"), "w", encoding="utf-8") as fh:
        fh.write("evt_block_time,symbol0,symbol1,fee_usd,reserves_usd,low_tick,top_tick,yield_per_dollar\n")
        fh.write("2024-01-01 00:00:00,NA,B,1.5,0.0,60.0,120.0,inf\n")
        fh.write("2024-01-01 00:30:00,NA,B,1.0,2.0,60.0,120.0,0.5\n")
    latest = files.latest_snapshot_from_files(spark, scratch_dir).collect()
    assert len(latest) == 1
    row = latest[0]
    assert row["symbol0"] == "NA" and row["low_tick"] == 60 and row["pair"] == "NA_B"
    windows = files.read_window_files(spark, scratch_dir).orderBy("evt_block_time").collect()
    assert windows[0]["yield_per_dollar"] == float("inf")


def _copy_feed(odd, target):
    os.makedirs(target)
    shutil.copy(os.path.join(odd, "swap_events.parquet"), os.path.join(target, "swap_events.parquet"))


def test_streams_survive_restart_and_equal_batch(spark, odd, odd_tables, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    _copy_feed(odd, feed)
    store, checkpoint = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "checkpoint")
    stream = streaming.swap_event_stream(spark, feed)
    first = streaming.streaming_window_yields(odd_tables, stream, store, checkpoint)
    again = streaming.streaming_window_yields(odd_tables, streaming.swap_event_stream(spark, feed), store, checkpoint)
    expected = rollup.window_yields(yields.swap_yields(odd_tables))
    same_rows(expected, first)
    same_rows(expected, again)
    same_rows(yields.swap_yields(odd_tables), streaming.streaming_swap_yields(
        odd_tables, streaming.swap_event_stream(spark, feed), store, os.path.join(scratch_dir, "swap_checkpoint")))


def test_marks_and_cutoffs_ignore_the_session_zone(spark, odd_tables, scratch_dir):
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        for cutoff in CUTOFFS[:2]:
            incremental.incremental_swap_yields(landed(odd_tables, cutoff), scratch_dir)
        mark = incremental.read_mark(spark, scratch_dir, "swap_yields")
        newest = landed(odd_tables, CUTOFFS[1]).swap_events.agg(F.max("ingest_time")).first()[0]
        assert mark == newest
        stored = incremental.incremental_swap_yields(odd_tables, scratch_dir)
        same_rows(yields.swap_yields(odd_tables), stored)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_replayed_batches_never_count_twice(spark, odd_tables, scratch_dir):
    feed = odd_tables.swap_events
    first = feed.where(F.col("ingest_time") <= ntz_literal(CUTOFFS[1]))
    second = feed.where(F.col("ingest_time") > ntz_literal(CUTOFFS[1]))
    for part in (first, second):
        batch = incremental.batch_id(part)
        days = incremental.merge_new_swaps(odd_tables, part, scratch_dir, batch)
        incremental.refresh_windows(spark, scratch_dir, days)
    # A failed attempt of the second batch is replayed in full: swaps and window state.
    batch = incremental.batch_id(second)
    days = incremental.merge_new_swaps(odd_tables, second, scratch_dir, batch)
    incremental.refresh_windows(spark, scratch_dir, days)
    expected = yields.swap_yields(odd_tables)
    same_rows(expected, incremental.stored_swaps(spark, scratch_dir))
    same_rows(rollup.window_yields(expected), incremental.stored_windows(spark, scratch_dir))


def test_stream_over_several_landed_files_equals_batch(spark, odd_tables, scratch_dir):
    feed_dir = os.path.join(scratch_dir, "feed")
    bounds = [None, *CUTOFFS[:2], None]
    for i, (low, high) in enumerate(zip(bounds, bounds[1:])):
        part = odd_tables.swap_events
        if low is not None:
            part = part.where(F.col("ingest_time") > ntz_literal(low))
        if high is not None:
            part = part.where(F.col("ingest_time") <= ntz_literal(high))
        staging = os.path.join(scratch_dir, f"part{i}")
        part.coalesce(1).write.parquet(staging)
        name = next(f for f in os.listdir(staging) if f.endswith(".parquet"))
        os.makedirs(feed_dir, exist_ok=True)
        shutil.copy(os.path.join(staging, name), os.path.join(feed_dir, f"swap_events_{i}.parquet"))
    store, checkpoint = os.path.join(scratch_dir, "store"), os.path.join(scratch_dir, "checkpoint")
    windows = streaming.streaming_window_yields(
        odd_tables, streaming.swap_event_stream(spark, feed_dir, files_per_trigger=1), store, checkpoint
    )
    batches = spark.read.parquet(os.path.join(store, incremental.SWAP_STORE)).select("batch").distinct().count()
    assert batches == 3
    expected = yields.swap_yields(odd_tables)
    same_rows(rollup.window_yields(expected), windows)
    same_rows(expected, incremental.stored_swaps(spark, store))
    # The same files again, with a snapshot that takes in each one's days.
    snapshot = streaming.streaming_latest_snapshot(
        odd_tables,
        streaming.swap_event_stream(spark, feed_dir, files_per_trigger=1),
        os.path.join(scratch_dir, "snapshot_store"),
        os.path.join(scratch_dir, "snapshot_checkpoint"),
    )
    same_rows(reports.latest_snapshot(windows), snapshot)


def test_rows_that_land_after_a_stopped_run_lose_nothing(spark, odd_tables, scratch_dir):
    incremental.incremental_window_yields(landed(odd_tables, CUTOFFS[0]), scratch_dir)
    # The next run stops after storing its swaps; more rows land before it starts again.
    later = landed(odd_tables, CUTOFFS[1])
    feed = later.swap_events.where(F.col("ingest_time") > ntz_literal(CUTOFFS[0]))
    incremental.merge_new_swaps(later, feed, scratch_dir, incremental.batch_id(feed))
    stored = incremental.incremental_window_yields(odd_tables, scratch_dir)
    same_rows(rollup.window_yields(yields.swap_yields(odd_tables)), stored)


def test_keys_of_a_stopped_batch_do_not_hide_its_events(spark, odd_tables, scratch_dir, monkeypatch):
    incremental.incremental_swap_yields(landed(odd_tables, CUTOFFS[0]), scratch_dir)
    append = incremental.append_table

    def stop_before_swaps(df, path, folders):
        if path.endswith(incremental.SWAP_STORE):
            raise RuntimeError("stopped")
        append(df, path, folders)

    for cutoff in CUTOFFS[1:2] * 2:
        monkeypatch.setattr(incremental, "append_table", stop_before_swaps)
        with pytest.raises(RuntimeError, match="stopped"):
            incremental.incremental_swap_yields(landed(odd_tables, cutoff), scratch_dir)
    monkeypatch.setattr(incremental, "append_table", append)
    same_rows(yields.swap_yields(odd_tables), incremental.incremental_swap_yields(odd_tables, scratch_dir))
    same_rows(yields.swap_yields(odd_tables), incremental.incremental_swap_yields(odd_tables, scratch_dir))


def test_swaps_of_a_batch_stopped_before_its_keys_are_stored_once(spark, hand, scratch_dir, monkeypatch):
    append = incremental.append_table

    def stop_before_keys(df, path, folders):
        if path.endswith(incremental.KEY_STORE):
            raise RuntimeError("stopped")
        append(df, path, folders)

    monkeypatch.setattr(incremental, "append_table", stop_before_keys)
    with pytest.raises(RuntimeError, match="stopped"):
        incremental.incremental_swap_yields(hand, scratch_dir)
    monkeypatch.setattr(incremental, "append_table", append)
    for _ in range(2):
        same_rows(yields.swap_yields(hand), incremental.incremental_swap_yields(hand, scratch_dir))


def staged_bytes(spark):
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    return sum(os.path.getsize(os.path.join(root, f)) for root, _, names in os.walk(folder) for f in names)


def test_a_first_merge_stages_no_copy_of_its_events(spark, hand, scratch_dir):
    before = staged_bytes(spark)
    incremental.merge_new_swaps(hand, hand.swap_events, scratch_dir, 1)
    assert staged_bytes(spark) == before


def test_a_merge_moves_events_before_their_yields_exist(spark, hand, scratch_dir, monkeypatch):
    plans, append = {}, incremental.append_table

    def keep_plan(df, path, folders=()):
        plans[os.path.basename(path)] = df._jdf.queryExecution().optimizedPlan().toString()
        append(df, path, folders)

    monkeypatch.setattr(incremental, "append_table", keep_plan)
    incremental.merge_new_swaps(hand, hand.swap_events, scratch_dir, 1)
    above, _ = plans[incremental.SWAP_STORE].split("RebalancePartitions")
    assert above.count("Join LeftOuter") == 3, "pools and both prices are looked up after the move"
    same_rows(yields.swap_yields(hand), incremental.stored_swaps(spark, scratch_dir))


def test_only_repeated_events_are_shuffled_for_their_first_delivery(spark, odd_tables):
    feed = odd_tables.swap_events
    repeated = dedup.repeated_events(feed).checkpoint()
    assert 0 < repeated.count() < feed.count() / 4
    same_rows(dedup.first_deliveries(feed), dedup.first_deliveries_in_place(feed, repeated))


def test_merges_store_the_same_swaps_when_no_lookup_may_be_broadcast(spark, hand, scratch_dir):
    expected = yields.swap_yields(hand).checkpoint()
    spark.conf.set("pocketyield.broadcast.maxRows", "1")
    try:
        incremental.merge_new_swaps(hand, hand.swap_events, scratch_dir, 1)
        same_rows(expected, incremental.stored_swaps(spark, scratch_dir))
    finally:
        spark.conf.unset("pocketyield.broadcast.maxRows")


def test_a_small_batch_reads_only_its_own_buckets_of_keys(spark, odd_tables, scratch_dir):
    incremental.build_stores(odd_tables, scratch_dir)
    few = incremental.with_key_hashes(dedup.first_deliveries(odd_tables.swap_events).limit(2)).checkpoint()
    files = incremental.stored_keys(few, scratch_dir).select(F.input_file_name().alias("f")).distinct().collect()
    read = {r.f.split("bucket=")[1].split("/")[0] for r in files}
    assert read == {str(r.bucket) for r in few.select("bucket").distinct().collect()}


def test_repricing_a_token_leaves_files_without_its_pools_alone(spark, odd_tables, scratch_dir):
    day = dt.date(2024, 1, 5)
    swaps = yields.swap_yields(odd_tables).where((F.to_date("evt_block_time") == F.lit(day)) & F.col("token0_price").isNotNull())
    token = swaps.groupBy("token0").count().orderBy("count", "token0").first().token0
    chosen = (F.lower("contract_address") == token) & (F.col("day") == F.lit(day))
    earlier = odd_tables.token_prices_daily.withColumn("price", F.when(chosen, F.col("price") * 2).otherwise(F.col("price")))
    incremental.build_stores(odd_tables.with_prices(earlier), scratch_dir)
    store = os.path.join(scratch_dir, incremental.SWAP_STORE)
    files = lambda: {os.path.join(root, f) for root, _, names in os.walk(store) for f in names if f.endswith(".parquet")}
    before = files()
    windows = incremental.reprice_after_price_update(odd_tables, scratch_dir, earlier)
    same_rows(rollup.window_yields(yields.swap_yields(odd_tables)), windows)
    gone = {os.path.relpath(f, store).rsplit("/", 1)[0] for f in before - files()}
    assert gone and all(folder.startswith(f"day={day}/") for folder in gone) and len(gone) < incremental.POOL_BUCKETS


def test_latest_windows_are_found_without_reading_old_days(spark, odd_tables, scratch_dir, monkeypatch):
    latest = reports.latest_snapshot(rollup.window_yields(yields.swap_yields(odd_tables)))
    newest = latest.agg(F.max(F.to_date("evt_block_time"))).first()[0]
    busy = latest.where(F.to_date("evt_block_time") > F.lit(newest - dt.timedelta(days=3))).select(F.col("pool").alias("_pool"))
    events = odd_tables.swap_events
    tables = odd_tables.with_swaps(events.join(busy, F.lower(F.trim("contract_address")) == F.col("_pool"), "left_semi"))
    incremental.build_stores(tables, scratch_dir)
    read, stored = [], incremental.stored_windows
    monkeypatch.setattr(incremental, "stored_windows", lambda s, folder, days=None: read.append(days) or stored(s, folder, days))
    assert incremental.stored_snapshot(spark, scratch_dir).count() == busy.count()
    assert [len(days) for days in read] == [incremental.SEARCH_DAYS]


def test_a_pool_whose_newest_windows_went_is_found_further_back(spark, scratch_dir):
    tables = build_hand_tables(spark)
    old = tables.swap_events.withColumn("evt_block_time", F.col("evt_block_time") - F.expr("INTERVAL 90 DAYS"))
    old = old.withColumn("evt_tx_hash", F.concat("evt_tx_hash", F.lit("00")))
    prices = tables.token_prices_daily
    both = tables.with_swaps(tables.swap_events.unionByName(old)).with_prices(
        prices.unionByName(prices.withColumn("day", F.date_sub("day", 90)))
    )
    incremental.build_stores(both, scratch_dir)
    newest = incremental.stored_snapshot(spark, scratch_dir)
    same_rows(reports.latest_snapshot(rollup.window_yields(yields.swap_yields(both))), newest)
    days = sorted(r[0] for r in newest.select(F.to_date("evt_block_time")).distinct().collect())
    incremental.backfill_window_yields(both.with_swaps(old), scratch_dir, days[0], days[-1])
    same_rows(reports.latest_snapshot(rollup.window_yields(yields.swap_yields(both.with_swaps(old)))), incremental.stored_snapshot(spark, scratch_dir))


def test_an_event_keeps_its_first_delivery(spark, scratch_dir):
    tables = build_hand_tables(spark)
    events = tables.swap_events
    later = F.col("ingest_time") + F.expr("INTERVAL 5 DAYS")
    moved = events.where("evt_index = 1").withColumn("evt_block_time", F.col("evt_block_time") + F.expr("INTERVAL 1 DAY"))
    known = events.where("evt_index = 9").withColumn("contract_address", F.lit(POOL_AB))
    again = moved.unionByName(known).withColumn("ingest_time", later)
    incremental.incremental_window_yields(tables, scratch_dir)
    everything = tables.with_swaps(events.unionByName(again))
    windows = incremental.incremental_window_yields(everything, scratch_dir)
    same_rows(yields.swap_yields(everything), incremental.stored_swaps(spark, scratch_dir))
    same_rows(rollup.window_yields(yields.swap_yields(everything)), windows)


def test_backfill_removes_windows_of_a_day_without_swaps(spark, scratch_dir):
    tables = build_hand_tables(spark)
    incremental.build_stores(tables, scratch_dir)
    day = dt.date(2024, 1, 1)
    emptied = tables.with_swaps(tables.swap_events.where(F.to_date("evt_block_time") != F.lit(day)))
    assert incremental.backfill_window_yields(emptied, scratch_dir, day, day).count() == 0
    assert incremental.stored_windows(spark, scratch_dir).where(F.to_date("evt_block_time") == F.lit(day)).count() == 0


def test_stream_reads_a_table_stored_as_a_folder(spark, odd_tables, scratch_dir):
    odd_tables.swap_events.repartition(3).write.parquet(os.path.join(scratch_dir, "swap_events.parquet"))
    stream = streaming.swap_event_stream(spark, scratch_dir)
    store = os.path.join(scratch_dir, "store")
    stored = streaming.streaming_swap_yields(odd_tables, stream, store, os.path.join(scratch_dir, "checkpoint"))
    same_rows(yields.swap_yields(odd_tables), stored)


def test_tables_named_by_uri_include_the_tracked_pools(spark, odd):
    assert load_tables(spark, f"file://{odd}").tracked_pools.count() > 0


def test_text_that_is_no_number_fails_the_reading(spark):
    damaged = spark.createDataFrame([("x1",)], "fee string")
    with pytest.raises(Exception, match="is not a number"):
        damaged.select(files.parse_double("fee")).collect()


def test_backfill_takes_an_event_on_the_day_of_its_first_delivery(spark, scratch_dir):
    tables = build_hand_tables(spark)
    events = tables.swap_events
    # Made-up repeats that claim another day than the first delivery did.
    again = events.where("evt_index = 1").withColumns(
        {"evt_block_time": F.col("evt_block_time") + F.expr("INTERVAL 1 DAY"), "ingest_time": F.col("ingest_time") + F.expr("INTERVAL 5 DAYS")}
    )
    resent = tables.with_swaps(events.unionByName(again))
    day = dt.date(2024, 1, 2)
    found = incremental.backfill_window_yields(resent, scratch_dir, day, day)
    expected = rollup.window_yields(yields.swap_yields(resent)).where(F.to_date("evt_block_time") == F.lit(day))
    same_rows(expected, found)


def test_choosing_pools_keeps_other_events_out_of_the_deduplication(spark, odd_tables):
    chosen = dimensions.tracked_pool_list(odd_tables.tracked_pools)
    everything = yields.swap_yields(odd_tables)
    same_rows(everything.join(chosen, "pool", "left_semi"), yields.swap_yields(odd_tables, pools=chosen))
    feed = dedup.normalize_events(odd_tables.swap_events).withColumnRenamed("contract_address", "pool")
    few = dedup.all_deliveries(odd_tables.swap_events, feed.join(chosen, "pool", "left_semi"))
    assert 0 < few.count() < odd_tables.swap_events.count() / 2


def test_a_filter_spares_the_feed_a_shuffle_however_small_broadcasts_are(spark, odd_tables):
    chosen = dimensions.tracked_pool_list(odd_tables.tracked_pools).checkpoint()
    expected = yields.swap_yields(odd_tables, pools=chosen).checkpoint()
    swaps = odd_tables.swap_events
    spark.conf.set("pocketyield.broadcast.maxRows", "800")
    try:
        feed = dedup.normalize_events(swaps).withColumnRenamed("contract_address", "pool")
        few = dedup.all_deliveries(swaps, feed.join(F.broadcast(chosen), "pool", "left_semi"))
        plan = few._jdf.queryExecution().sparkPlan().toString()
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        assert 0 < few.count() < swaps.count() / 2
        same_rows(expected, yields.swap_yields(odd_tables, pools=chosen))
    finally:
        spark.conf.unset("pocketyield.broadcast.maxRows")


def test_symbols_with_line_breaks_survive_the_files(spark, hand, scratch_dir):
    odd_symbol = "A\r\n100%0A"  # made up
    swaps = yields.swap_yields(hand).withColumn("symbol0", F.lit(odd_symbol))
    files.export_swap_files(swaps, scratch_dir)
    found = files.read_swap_files(spark, scratch_dir)
    assert found.count() == swaps.count() and {r.symbol0 for r in found.select("symbol0").collect()} == {odd_symbol}
