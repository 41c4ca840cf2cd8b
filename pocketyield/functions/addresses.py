"""Canonical forms of on-chain identifiers.

Addresses and transaction hashes arrive in mixed case and sometimes padded
with spaces; they compare case-insensitively. Every join and grouping key goes
through ``canonical`` first.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical(col: str | Column) -> Column:
    """Trimmed, lower-case form of an address or hash (null stays null)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.trim(c))


def pair_label(symbol0: str | Column, symbol1: str | Column) -> Column:
    """``symbol0 + '_' + symbol1`` exactly as registered; null if either symbol is null."""
    return F.concat(F.col(symbol0) if isinstance(symbol0, str) else symbol0, F.lit("_"),
                    F.col(symbol1) if isinstance(symbol1, str) else symbol1)


def matches_pair(symbol_a: str, symbol_b: str) -> Column:
    """True for rows whose (symbol0, symbol1) equal the two symbols in either order, compared exactly."""
    s0, s1 = F.col("symbol0"), F.col("symbol1")
    return ((s0 == F.lit(symbol_a)) & (s1 == F.lit(symbol_b))) | (
        (s0 == F.lit(symbol_b)) & (s1 == F.lit(symbol_a))
    )
