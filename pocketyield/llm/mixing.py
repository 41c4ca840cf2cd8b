"""Mixing sources to target weights by proportionate-fair scheduling.

Each source's documents form blocks of about equal text, and every block gets a
slot. Slots come in periods. By the end of each period a source has had its
weight's share of all slots so far, rounded, so rounding never adds up. Within
a period with c of its blocks, block k of a source (from 0) may come no earlier
than slot floor(k * period / c) and no later than slot
ceil((k + 1) * period / c) - 1; giving each slot to the released block with the
earliest deadline meets every deadline. At any slot a source is then less than
two blocks away from its weight's share, however many periods there are.

Sources with less than one slot a period take common turns, so a period never
has more takers than slots. Periods are worked out apart from each other, and
only those that some block needs.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pocketyield.operators.joins import lookup_join

PERIOD = 1000
BLOCK_CHARS = 100_000
_PARTS = 256  # of a source, to number its blocks without gathering them
_TASKS = 32  # that work out periods
_TURNS = 1000  # common turns that are put in order together


def tempered_weights(documents: DataFrame, exponent: float = 0.7) -> DataFrame:
    """Target weights that grow as a power of each source's text, so that small sources count for more.

    Exponent 1 gives every source its own share of the text, 0 gives all the same.
    """
    sizes = documents.groupBy(_source().alias("source")).agg(F.sum(_size()).cast("double").alias("size"))
    return sizes.select("source", F.pow("size", F.lit(exponent)).alias("weight"))


def fixed_weights(documents: DataFrame, weights: Mapping[str, float]) -> DataFrame:
    """Given target weights; sources that they don't name share one slot a period."""
    sources = documents.select(_source().alias("source")).distinct()
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]) if weights else F.lit(None)
    return sources.select("source", (given[F.col("source")] if weights else given).cast("double").alias("weight"))


def _source() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(""))


def _size() -> Column:
    return F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).cast("long") + 1


def _targets(weights: DataFrame, period: int) -> DataFrame:
    """Every source's share of the slots: source, share, and whether it takes common turns."""
    positive = F.when(F.col("weight") > 0, F.col("weight")).otherwise(0.0)
    sources = weights.select("source", positive.alias("weight"))
    whole = sources.agg(F.sum("weight").alias("total"), F.count_if(F.col("weight") == 0).alias("without"), F.count(F.lit(1)).alias("n"))
    # Sources without a weight share one slot a period.
    spare = F.when(F.col("without") > 0, 1 / period).otherwise(0.0)
    share = F.when(F.col("total") == 0, 1 / F.col("n")).when(F.col("weight") == 0, spare / F.col("without"))
    share = share.otherwise((1 - spare) * F.col("weight") / F.col("total"))
    shares = sources.crossJoin(F.broadcast(whole)).select("source", share.alias("share"))
    return shares.withColumn("common", F.col("share") * period < 1 - 1e-9)


def _takers(targets: DataFrame) -> DataFrame:
    """One row: the takers of turns by source (null: the common turns), each with its stretch of the shares laid end to end."""
    taker = F.when(~F.col("common"), F.col("source")).alias("source")
    takers = targets.groupBy(taker).agg(F.sum("share").alias("share"))
    # Nulls sort first, so common turns, which may be rarer than one a period, are rounded down.
    listed = takers.agg(F.sort_array(F.collect_list(F.struct("source", "share"))).alias("takers")).where(F.size("takers") > 0)
    up_to = lambda n: F.aggregate(F.slice("takers", 1, n), F.lit(0.0), lambda total, t: total + t["share"])
    whole = up_to(F.size("takers"))
    stretch = lambda t, i: F.struct(t["source"].alias("source"), (up_to(i) / whole).alias("start"), (up_to(i + 1) / whole).alias("end"))
    return listed.select(F.transform("takers", stretch).alias("takers"))


def _blocks_before(taker: Column, number: Column, period: int) -> Column:
    """How many blocks a taker has had when a period begins."""
    return F.floor(taker["end"] * (number * period)) - F.floor(taker["start"] * (number * period))


def _period_slots(numbers: DataFrame, takers: DataFrame, period: int) -> DataFrame:
    """The slots of the periods in ``numbers``: slot, source (null: a common turn) and block."""
    number = F.col("number")

    def own(taker: Column) -> Column:
        first = _blocks_before(taker, number, period)
        blocks = _blocks_before(taker, number + 1, period) - first
        return F.struct(taker["source"].alias("source"), first.alias("first"), blocks.alias("blocks"))

    dealt = numbers.repartition(_TASKS, "number").crossJoin(F.broadcast(takers))
    sources = dealt.select("number", F.filter(F.transform("takers", own), lambda s: s["blocks"] > 0).alias("sources"))
    turns = sources.select("number", F.posexplode(_turns(F.col("sources"), F.lit(period).cast("long"))).alias("at", "turn"))
    return turns.select((number * period + F.col("at")).alias("slot"), "turn.source", "turn.block")


def schedule(weights: DataFrame, period: int = PERIOD, periods: int = 1) -> DataFrame:
    """The first periods' slots: slot, the source it goes to (null: a common turn) and which of its blocks.

    ``weights`` has source and weight; sources with a zero, negative or null
    weight share one slot a period.
    """
    numbers = weights.sparkSession.range(periods).withColumnRenamed("id", "number")
    return _period_slots(numbers, _takers(_targets(weights, period)), period)


def _block_slots(sizes: DataFrame, weights: DataFrame, period: int, block_chars: int) -> DataFrame:
    """The slot of every block: _source, block and slot. ``sizes`` has _source and its text's size."""
    targets = _targets(weights, period)
    takers = _takers(targets)
    last = F.floor((F.col("size") - 1) / block_chars)
    blocks = sizes.join(targets.withColumnRenamed("source", "_source"), "_source")
    blocks = blocks.select("_source", "share", "common", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("block"))
    # Common turns go by when a source's own share would place its block; a phase keeps equal sources apart.
    phase = F.pmod(F.xxhash64("_source"), F.lit(1009)) / 1009
    common = blocks.where("common").withColumn("due", (F.col("block") + phase) / F.col("share"))
    all_shares = targets.where("common").agg(F.sum("share").alias("all_shares"))
    common = common.crossJoin(F.broadcast(all_shares)).withColumn("group", F.floor(F.col("due") * F.col("all_shares") / _TURNS))
    groups = common.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.orderBy("group").rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.select("group", F.coalesce(earlier, F.lit(0)).alias("earlier"))
    place = F.row_number().over(Window.partitionBy("group").orderBy("due", "_source", "block"))
    common = common.withColumn("place", place).join(groups, "group")
    turns = common.select("_source", "block", F.lit(None).cast("string").alias("source"), (F.col("earlier") + F.col("place") - 1).alias("turn"))
    turns = turns.unionByName(blocks.where("not common").select("_source", "block", F.col("_source").alias("source"), F.col("block").alias("turn")))
    # The period of a turn is the one in which the taker's share reaches it, or a neighbour by rounding.
    each = takers.select(F.explode("takers").alias("taker")).withColumn("source", F.col("taker.source"))
    turns = turns.join(F.broadcast(each), turns["source"].eqNullSafe(each["source"])).drop(each["source"])
    taker = F.col("taker")
    reached = F.ceil((F.col("turn") + 1) / ((taker["end"] - taker["start"]) * period)) - 1
    passed = lambda number: (_blocks_before(taker, number, period) <= F.col("turn")).cast("long")
    numbers = turns.select((reached - 1 + passed(reached) + passed(reached + 1)).alias("number")).distinct()
    slots = _period_slots(numbers, takers, period).select("slot", F.col("source").alias("_taker"), F.col("block").alias("_turn"))
    return turns.join(slots, F.col("source").eqNullSafe(F.col("_taker")) & (F.col("turn") == F.col("_turn"))).select("_source", "block", "slot")


def _turns(sources: Column, slots: Column) -> Column:
    """For each slot the source and block it goes to: of the released blocks, the one with the earliest deadline."""
    none = F.transform(sources, lambda s: F.lit(0).cast("long"))
    start = F.struct(none.alias("done"), F.array().cast("array<struct<source:string,block:bigint>>").alias("turns"))

    def next_slot(state: Column, slot: Column) -> Column:
        waiting = F.transform(
            sources,
            lambda source, i: F.struct(
                (F.floor(state["done"][i] * slots / source["blocks"]) > slot).alias("not_yet"),
                F.ceil((state["done"][i] + 1) * slots / source["blocks"]).alias("deadline"),
                i.alias("i"),
            ),
        )
        best = F.array_min(waiting)["i"]
        turn = F.struct(sources[best]["source"].alias("source"), (sources[best]["first"] + state["done"][best]).alias("block"))
        return F.struct(
            F.transform(state["done"], lambda k, i: k + (i == best).cast("long")).alias("done"),
            F.concat(state["turns"], F.array(turn)).alias("turns"),
        )

    return F.aggregate(F.sequence(F.lit(0).cast("long"), slots - 1), start, next_slot, lambda state: state["turns"])


def mix(documents: DataFrame, weights: DataFrame, period: int = PERIOD, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Give every document the slot of its source's block: adds block, slot and block_start.

    Reads doc_id, source (null: the source "") and text (null: empty); a
    document belongs to the block in which it begins, and block_start says
    where, in characters. Ordered by slot and block_start, the documents keep
    to the target weights; when a source has no more blocks its slots stay
    empty. Every row is kept, repeated ones too. Input columns with the names
    of added ones are replaced.
    """
    rows = documents.drop("block", "slot", "block_start")
    order = F.xxhash64("doc_id", "text")
    rows = rows.withColumns({"_source": _source(), "_size": _size(), "_order": order})
    rows = rows.withColumn("_part", F.pmod("_order", F.lit(_PARTS)))
    # Where each part of a source begins, then where each document does within its part.
    part_sizes = rows.groupBy("_source", "_part").agg(F.sum("_size").alias("_part_size"))
    earlier = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = part_sizes.select("_source", "_part", F.coalesce(F.sum("_part_size").over(earlier), F.lit(0)).alias("_part_start"))
    before = Window.partitionBy("_source", "_part").orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_before", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    rows = rows.join(parts, ["_source", "_part"]).withColumn("_start", F.col("_part_start") + F.col("_before"))
    rows = rows.withColumn("block", F.floor(F.col("_start") / block_chars))
    sizes = part_sizes.groupBy("_source").agg(F.sum("_part_size").alias("size"))
    slots = _block_slots(sizes, weights, period, block_chars)
    placed = lookup_join(rows, slots, ["_source", "block"], "inner", skewed_keys=False)
    kept = [c for c in documents.columns if c not in ("block", "slot", "block_start")]
    return placed.select(*kept, "block", "slot", (F.col("_start") % block_chars).alias("block_start"))
