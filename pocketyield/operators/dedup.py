"""One row per swap event from a feed that delivers some events more than once.

An event is identified by ``(evt_tx_hash, evt_index)`` with the hash compared
case-insensitively. Re-sent deliveries carry a newer ``ingest_time``; the
earliest delivery wins. The plan is one shuffle on the event key followed by
a sort within each partition; the filtered ``row_number`` lets Spark keep
only each task's best delivery per event before the shuffle (window group
limit), so even an event delivered millions of times reaches its reducer as
one row per map task. Columns not used downstream are pruned below
the window, so only what a job needs crosses the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.functions.addresses import canonical
from pocketyield.operators.joins import bloom_marked, bloom_semi_join

EVENT_KEY = ["evt_tx_hash", "evt_index"]

# Delivery order: earliest landing first; the rest only makes ties deterministic,
# so a recomputed partition picks the same delivery.
DELIVERY_ORDER = ["ingest_time", "evt_block_time", "contract_address", "amount0", "amount1", "liquidity", "tick"]

DEDUP_COLUMNS = [
    "contract_address",
    "evt_tx_hash",
    "evt_index",
    "evt_block_time",
    "evt_block_number",
    "sender",
    "recipient",
    "amount0",
    "amount1",
    "sqrt_price_x96",
    "liquidity",
    "tick",
    "ingest_time",
    "deliveries",
]


def normalize_events(swap_events: DataFrame) -> DataFrame:
    """Canonical (trimmed, lower-case) addresses and transaction hash; other columns unchanged."""
    present = set(swap_events.columns)
    return swap_events.withColumns(
        {c: canonical(c) for c in ("contract_address", "evt_tx_hash", "sender", "recipient") if c in present}
    )


def _delivery_window() -> Window:
    return Window.partitionBy(*EVENT_KEY).orderBy(*[F.col(c).asc_nulls_last() for c in DELIVERY_ORDER])


def first_deliveries(swap_events: DataFrame) -> DataFrame:
    """Normalized events, one row per event: the delivery with the earliest ``ingest_time``."""
    events = normalize_events(swap_events)
    rank = F.row_number().over(_delivery_window())
    return events.withColumn("_delivery", rank).where(F.col("_delivery") == 1).drop("_delivery")


def _event_hash() -> Column:
    return F.xxhash64(canonical("evt_tx_hash"), "evt_index").alias("_event")


def repeated_events(swap_events: DataFrame) -> DataFrame:
    """Hashes of the keys that are delivered more than once (column ``_event``); only hashes are shuffled."""
    counted = swap_events.select(_event_hash()).groupBy("_event").agg(F.count(F.lit(1)).alias("_deliveries"))
    return counted.where(F.col("_deliveries") > 1).select("_event")


def first_deliveries_in_place(swap_events: DataFrame, repeated: DataFrame) -> DataFrame:
    """``first_deliveries`` of a feed whose ``repeated_events`` are known: only their deliveries are shuffled."""
    marked = bloom_marked(swap_events.select("*", _event_hash()), repeated, "_event").drop("_event")
    once = normalize_events(marked.where(~F.col("_wanted")).drop("_wanted"))
    return once.unionByName(first_deliveries(marked.where("_wanted").drop("_wanted")))


def all_deliveries(swap_events: DataFrame, some: DataFrame) -> DataFrame:
    """Every delivery of the events of which ``some`` holds at least one, unchanged.

    Deliveries of one event can differ in pool or time, so a choice by either
    must look at the first one. Taking all deliveries of the candidates keeps
    the rest of the feed out of the deduplication and its shuffle. Events are
    matched by a hash of their key: a chance match lets a few others in, whole
    as well, which the choice among first deliveries then drops.
    """
    return bloom_semi_join(swap_events.select("*", _event_hash()), some.select(_event_hash()), "_event").drop("_event")


def dedup_swap_events(swap_events: DataFrame, columns: Sequence[str] = DEDUP_COLUMNS) -> DataFrame:
    """Clean feed: the earliest delivery of every event plus ``deliveries``, its number of source rows.

    One scan and one shuffle: each task first reduces an event to its least
    delivery and their count, so a hot event never lands whole in one task.
    With fewer ``columns``, only those and what decides between deliveries
    before them are read.
    """
    others = [c for c in columns if c not in (*EVENT_KEY, *DELIVERY_ORDER, "deliveries")]
    last = max((DELIVERY_ORDER.index(c) for c in columns if c in DELIVERY_ORDER), default=0)
    order = DELIVERY_ORDER if others else DELIVERY_ORDER[: last + 1]
    nulls_last = [part for c in order for part in (F.col(c).isNull().alias(f"no_{c}"), F.col(c))]
    grouped = normalize_events(swap_events).groupBy(*EVENT_KEY).agg(
        F.min(F.struct(*nulls_last, *others)).alias("_first"), F.count(F.lit(1)).cast("int").alias("deliveries")
    )
    return grouped.select(*[c if c in (*EVENT_KEY, "deliveries") else f"_first.{c}" for c in columns])
