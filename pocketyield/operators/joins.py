"""Joins of the large swap feed against dimension tables.

Pools, tokens and daily prices do not grow with the number of swaps, so they
are normally broadcast and every fact-side join is a map-side hash lookup with
no shuffle. A dimension is broadcast only after its rows and bytes have been
checked against ``pocketyield.broadcast.maxRows`` and ``maxBytes``; a larger one is joined with a
shuffle in which the fact side is salted, so a hot key (one pool can hold a
third of all swaps) is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pocketyield import session

SALT = "_salt"
FILTER_ROW_BYTES = 64  # memory of a broadcast row of two numbers


def fits_broadcast(dim: DataFrame, max_rows: int) -> bool:
    """True when ``dim`` has at most ``max_rows`` rows (counts no further) and its values fit the session's byte limit."""
    texts = [F.coalesce(F.octet_length(name), F.lit(0)) for name, kind in dim.dtypes if kind in ("string", "binary")]
    row_bytes = sum(texts, F.lit(8 * len(dim.columns))).cast("long")
    rows, size = dim.limit(max_rows + 1).agg(F.count(F.lit(1)), F.coalesce(F.sum(row_bytes), F.lit(0))).first()
    return rows <= max_rows and size <= session.broadcast_max_bytes(dim.sparkSession)


def lookup_join(
    fact: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    how: str = "left",
    salt_from: Sequence[str] | None = None,
    max_rows: int | None = None,
    small: bool | None = None,
    skewed_keys: bool = True,
) -> DataFrame:
    """Join ``fact`` to a dimension on equal ``on`` columns, keeping the fact side whole.

    ``how`` is ``"left"``, ``"inner"``, ``"left_semi"`` or ``"left_anti"``. The
    dimension is broadcast when its checked size allows; otherwise both sides
    shuffle on ``on`` plus a salt taken from a hash of ``salt_from`` (default:
    the fact columns ``evt_tx_hash``, ``evt_index``), and the dimension is
    replicated once per salt value. ``small`` passes a size check already made
    on the same dimension. With ``skewed_keys=False`` (keys spread evenly, such
    as event keys) the large case is a plain shuffled join with no salt.
    """
    spark = fact.sparkSession
    limit = session.broadcast_max_rows(spark) if max_rows is None else max_rows
    if small is None:
        small = fits_broadcast(dim, limit)
    if small:
        return fact.join(F.broadcast(dim), list(on), how)
    if not skewed_keys:
        return fact.join(dim, list(on), how)
    buckets = session.salt_buckets(spark)
    salt_cols = list(salt_from or ("evt_tx_hash", "evt_index"))
    salted_fact = fact.withColumn(SALT, F.pmod(F.xxhash64(*salt_cols), F.lit(buckets)).cast("int"))
    salted_dim = dim.withColumn(SALT, F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))))
    return salted_fact.join(salted_dim, [*on, SALT], how).drop(SALT)


def _set_bits(value: Column) -> Column:
    """Four of 64 bits that a hash value chooses, as a number with these bits set."""
    choice = F.xxhash64(value)
    place = lambda i: F.shiftrightunsigned(choice, 6 * i).bitwiseAND(F.lit(63)).cast("int")
    one = lambda i: F.call_function("shiftleft", F.lit(1).cast("long"), place(i))
    return one(0).bitwiseOR(one(1)).bitwiseOR(one(2)).bitwiseOR(one(3))


def bloom_marked(fact: DataFrame, wanted: DataFrame, on: str) -> DataFrame:
    """``fact`` with ``_wanted``: true where ``on`` occurs in ``wanted``, and by chance for some other rows.

    ``on`` holds 64-bit hashes. The wanted ones become a Bloom filter that is
    broadcast, so ``fact`` is marked where it is read and never shuffled. The
    filter has 16 bits for each of them (under 1 % of the others pass), up to
    the session's limits for broadcasts; beyond that more others pass, but no
    wanted row is ever missed.
    """
    spark = fact.sparkSession
    most = min(session.broadcast_max_rows(spark), session.broadcast_max_bytes(spark) // FILTER_ROW_BYTES)
    blocks = max(1, min(wanted.count() // 4, most))
    block, bits = F.pmod(F.col(on), F.lit(blocks)).alias("_block"), _set_bits(F.col(on)).alias("_bits")
    filled = wanted.select(block, bits).groupBy("_block").agg(F.bit_or("_bits").alias("_filled"))
    probed = fact.select("*", block, bits).join(F.broadcast(filled), "_block", "left")
    found = F.coalesce(F.col("_filled").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return probed.withColumn("_wanted", found).drop("_block", "_bits", "_filled")


def bloom_semi_join(fact: DataFrame, wanted: DataFrame, on: str) -> DataFrame:
    """The rows of ``fact`` whose ``on`` occurs in ``wanted``, and by chance some others (see ``bloom_marked``)."""
    return bloom_marked(fact, wanted, on).where("_wanted").drop("_wanted")
