"""Alerts for prices that leave their range, against a plain loop over the feed, with stops and repeats."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pocketyield.functions.addresses import canonical
from pocketyield.functions.timebuckets import ntz_literal
from pocketyield.operators.dedup import first_deliveries
from pocketyield.sources.tables import load_tables
from pocketyield.streaming import alerts
from pocketyield.streaming.swaps import swap_event_stream

from hand_tables import table_folder


def plain_alerts(tables, half_width):
    known = {r[0] for r in tables.pool_created.select(canonical("pool")).collect()}
    events = [r for r in first_deliveries(tables.swap_events).collect() if r.tick is not None and r.contract_address in known]
    centres, newest, found = {}, {}, set()
    for e in sorted(events, key=lambda e: (e.ingest_time, e.evt_block_time, e.evt_index, e.evt_tx_hash)):
        pool, place = e.contract_address, (e.evt_block_time, e.evt_index)
        if place < newest.get(pool, place):
            continue
        newest[pool] = place
        centre = centres.setdefault(pool, e.tick)
        if abs(e.tick - centre) > half_width:
            found.add((e.evt_tx_hash, e.evt_index, pool, e.evt_block_time, e.ingest_time, centre, e.tick))
            centres[pool] = e.tick
    return found


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_alerts_survive_stops_and_repeated_batches(spark, scratch_dir, folder):
    tables = load_tables(spark, table_folder(folder))
    expected = plain_alerts(tables, 300)
    feed, landing, store = tables.swap_events, os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "store")
    early = F.col("ingest_time") < ntz_literal(dt.date(2024, 4, 1))
    parts = [feed.where(early), feed.where(~early)]
    for number, part in enumerate(parts):
        part.coalesce(1).write.parquet(os.path.join(landing, f"swap_events_{number}.parquet"))
        stream = swap_event_stream(spark, landing)
        found = alerts.streaming_range_alerts(tables.pool_created, stream, store, os.path.join(scratch_dir, "progress"), 300)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) > 10 and set(rows) == expected
    alerts.raise_alerts(tables.pool_created, parts[1], store, 1, 300)
    again = [tuple(r) for r in alerts.stored_alerts(spark, store).collect()]
    assert sorted(again) == sorted(rows)
