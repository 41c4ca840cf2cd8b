"""Structured Streaming versions of the per-swap, window and snapshot tables.

The swap feed is read as a file stream in landing order; pools, tokens and
prices are static lookups. Progress lives in a checkpoint folder, so a stopped
query restarts where it left off.

- Per-swap yields: each micro-batch is merged into a day-partitioned store by
  event key (``merge_new_swaps``), its rows tagged with the batch's
  identifier (its newest ingest time). A replayed batch after a restart finds
  its keys already stored and adds nothing, so every event lands exactly
  once, however late a repeat delivery arrives.
- Windows: each micro-batch is merged into the per-swap store the same way;
  then the windows of every day it touches are recomputed from the stored
  swaps, so repeats and replayed batches never count twice and events of any
  lateness update their windows. The latest-snapshot table takes in the windows
  of the touched days after every micro-batch.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pocketyield.functions.timebuckets import utc_day
from pocketyield.operators import reports
from pocketyield.plans.incremental import (
    batch_id,
    merge_new_swaps,
    refresh_windows,
    stored_snapshot,
    stored_swaps,
    stored_windows,
)
from pocketyield.plans.storage import read_if_exists, write_table
from pocketyield.sources.schemas import SWAP_EVENTS
from pocketyield.sources.tables import SwapTables


def swap_event_stream(
    spark: SparkSession, folder: str, file_glob: str = "swap_events*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """The swap feed as a stream of the files, or folders of files, in ``folder`` that match ``file_glob``.

    ``files_per_trigger`` bounds a micro-batch; by default it takes all that has landed.
    """
    reader = spark.readStream.schema(SWAP_EVENTS)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(os.path.join(folder, file_glob))


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def streaming_swap_yields(
    tables: SwapTables, stream: DataFrame, store_dir: str, checkpoint_dir: str, rule: str = "compat"
) -> DataFrame:
    """Run the per-swap stream over everything available, then return the stored per-swap table."""

    def merge(feed: DataFrame, epoch: int) -> None:
        batch = batch_id(feed)
        if batch is not None:
            merge_new_swaps(tables, feed, store_dir, batch, rule)

    query = (
        stream.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return stored_swaps(stream.sparkSession, store_dir)


def update_snapshot(spark: SparkSession, store_dir: str, snapshot_dir: str, days: list[dt.date]) -> None:
    """Bring the latest-snapshot table up to date with the stored windows of ``days``.

    More swaps never remove a window, so a pool's newest one is either the one
    in the table or lies in these days; no other day of the store is read.
    """
    snapshot = read_if_exists(spark, snapshot_dir)
    if snapshot is None:
        write_table(stored_snapshot(spark, store_dir), snapshot_dir)
        return
    other_days = snapshot.drop("pair").where(~utc_day("evt_block_time").isin(days))
    windows = other_days.unionByName(stored_windows(spark, store_dir, days)).checkpoint()
    write_table(reports.latest_snapshot(windows), snapshot_dir)


def streaming_window_yields(
    tables: SwapTables,
    stream: DataFrame,
    store_dir: str,
    checkpoint_dir: str,
    rule: str = "compat",
    snapshot_dir: str | None = None,
) -> DataFrame:
    """Run the window stream over everything available, then return the stored window table.

    Each micro-batch merges its first deliveries into the per-swap store and
    recomputes the windows of the days it touches, so late events update their
    windows and repeats never count twice. With
    ``snapshot_dir``, the latest-snapshot table there is brought up to date
    after every micro-batch.
    """

    def process(feed: DataFrame, epoch: int) -> None:
        spark = feed.sparkSession
        batch = batch_id(feed)
        if batch is None:
            return
        days = merge_new_swaps(tables, feed, store_dir, batch, rule)
        refresh_windows(spark, store_dir, days)
        if snapshot_dir is not None:
            update_snapshot(spark, store_dir, snapshot_dir, days)

    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    _run(query)
    return stored_windows(stream.sparkSession, store_dir)


def streaming_latest_snapshot(
    tables: SwapTables, stream: DataFrame, store_dir: str, checkpoint_dir: str, rule: str = "compat"
) -> DataFrame:
    """Run the window stream, keeping a latest-snapshot table current; return the snapshot table."""
    snapshot_dir = os.path.join(store_dir, "latest_snapshot")
    streaming_window_yields(tables, stream, store_dir, checkpoint_dir, rule, snapshot_dir)
    snapshot = read_if_exists(stream.sparkSession, snapshot_dir)
    return stored_snapshot(stream.sparkSession, store_dir) if snapshot is None else snapshot

