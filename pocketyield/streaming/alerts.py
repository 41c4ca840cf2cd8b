"""Live alerts when a pool's price leaves the range that a provider would hold around it.

Each micro-batch writes its own partition, named by its number, of three tables:

- ``alerts/``  the alerts that it raised
- ``centres/`` every pool's centre, with its newest event so far
- ``keys/``    hashes of the events that it decided, in buckets

It reads only partitions of earlier batches. A batch that runs again after a
stop therefore finds the same state and replaces what it wrote before, so no
alert is lost or repeated.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pocketyield.functions.addresses import canonical
from pocketyield.operators.dedup import first_deliveries
from pocketyield.operators.joins import lookup_join
from pocketyield.plans.incremental import HASHES, with_key_hashes
from pocketyield.plans.storage import read_if_exists, replace_partitions

HALF_WIDTH = 1000  # ticks
_EVENT = ["evt_tx_hash", "evt_index", "pool", "evt_block_time", "ingest_time", "tick"]
ALERTS = (
    "evt_tx_hash string, evt_index long, pool string, evt_block_time timestamp_ntz, ingest_time timestamp_ntz, "
    "centre_tick int, tick int"
)


def follow_prices(centres: DataFrame, events: DataFrame, half_width: int) -> DataFrame:
    """The alerts that ``events`` raise and, as rows without a hash, every pool's new centre and newest event.

    ``centres`` holds such rows of the batch before. A pool's events are read
    as a stream in the order in which they landed.
    """

    def follow(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for batch in batches for row in batch.itertuples(index=False))
        for pool, history in groupby(rows, key=lambda row: row.pool):
            start = next(history)
            centre, newest, found = start.tick, start, []
            for row in history:
                if (row.evt_block_time, row.evt_index) < (newest.evt_block_time, newest.evt_index):
                    continue
                newest = row
                if abs(row.tick - centre) > half_width:
                    found.append((row.evt_tx_hash, row.evt_index, pool, row.evt_block_time, row.ingest_time, centre, row.tick))
                    centre = row.tick
            found.append((None, newest.evt_index, pool, newest.evt_block_time, newest.ingest_time, centre, centre))
            yield pd.DataFrame(found, columns=[*_EVENT[:-1], "centre_tick", "tick"])

    landed = ["ingest_time", "evt_block_time", "evt_index", "evt_tx_hash"]
    both = centres.select(*_EVENT).unionByName(events.select(*_EVENT))
    ordered = both.repartition("pool").sortWithinPartitions("pool", F.col("evt_tx_hash").isNotNull(), *landed)
    return ordered.mapInPandas(follow, ALERTS)


def _earlier(spark: SparkSession, path: str, batch: int) -> DataFrame | None:
    stored = read_if_exists(spark, path)
    return None if stored is None else stored.where(F.col("batch") < batch)


def raise_alerts(pool_created: DataFrame, feed: DataFrame, store_dir: str, batch: int, half_width: int = HALF_WIDTH) -> None:
    """Work through one batch of the swap feed; running the newest batch again changes nothing."""
    spark = feed.sparkSession
    keys_dir, centres_dir, alerts_dir = (os.path.join(store_dir, name) for name in ("keys", "centres", "alerts"))
    events = with_key_hashes(first_deliveries(feed))
    decided = _earlier(spark, keys_dir, batch)
    if decided is not None:
        buckets = [r[0] for r in events.select("bucket").distinct().collect()]
        decided = decided.where(F.col("bucket").isin(buckets)).select(*HASHES)
        known = lookup_join(decided, events.select(*HASHES), HASHES, "left_semi", skewed_keys=False)
        events = lookup_join(events, known, HASHES, "left_anti", skewed_keys=False)
    number = F.lit(batch).cast("long").alias("batch")
    events = events.checkpoint()
    pools = pool_created.select(canonical("pool").alias("pool")).distinct()
    priced = events.where(F.col("tick").isNotNull()).withColumnRenamed("contract_address", "pool")
    priced = lookup_join(priced, pools, ["pool"], "left_semi")
    centres = _earlier(spark, centres_dir, batch)
    if centres is None:
        centres = spark.createDataFrame([], ALERTS)
    else:
        centres = centres.where(F.col("batch") == centres.agg(F.max("batch")).first()[0])
    followed = follow_prices(centres, priced, half_width).select("*", number).checkpoint()
    replace_partitions(followed.where(F.col("evt_tx_hash").isNotNull()), alerts_dir, ["batch"])
    replace_partitions(followed.where(F.col("evt_tx_hash").isNull()), centres_dir, ["batch"])
    replace_partitions(events.select(*HASHES, number, "bucket"), keys_dir, ["batch", "bucket"])


def streaming_range_alerts(
    pool_created: DataFrame, stream: DataFrame, store_dir: str, checkpoint_dir: str, half_width: int = HALF_WIDTH
) -> DataFrame:
    """Run the alert stream over everything available, then return the table of all alerts.

    A pool's first event sets its centre. An event more than ``half_width``
    ticks away raises an alert and becomes the centre. Repeated deliveries, and
    events older than one already seen in their pool, are ignored.
    """
    query = (
        stream.writeStream.foreachBatch(lambda feed, batch: raise_alerts(pool_created, feed, store_dir, batch, half_width))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return stored_alerts(stream.sparkSession, store_dir)


def stored_alerts(spark: SparkSession, store_dir: str) -> DataFrame:
    """The alert table (empty before the first alert)."""
    alerts = read_if_exists(spark, os.path.join(store_dir, "alerts"))
    return spark.createDataFrame([], ALERTS) if alerts is None else alerts.drop("batch")
