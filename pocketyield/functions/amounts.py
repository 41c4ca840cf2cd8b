"""Raw amounts, fees and USD values.

Raw amounts and liquidity are decimal integer strings that can exceed 128 bits'
worth of BIGINT; they are read as doubles with ``try_cast`` so a malformed
value becomes null instead of failing an ANSI-mode job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

FEE_DENOMINATOR = 1_000_000.0  # fee tiers are in millionths: 3000 is 0.3%


def raw_number(col: str | Column) -> Column:
    """A decimal integer string read as a double; null when absent or not a number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double")


def scale_decimals(raw: Column, decimals: Column) -> Column:
    """Raw token units to whole tokens: ``raw / 10^decimals``."""
    return raw / F.pow(F.lit(10.0), decimals)


def fee_fraction(fee: Column) -> Column:
    """Fee tier as a fraction of the input amount (``fee / 1e6``)."""
    return fee / F.lit(FEE_DENOMINATOR)


def leg_fee(amount: Column, fraction: Column, decimals: Column) -> Column:
    """Fee in whole tokens paid on one leg: only an input leg (amount > 0) pays; else 0, also for null."""
    return F.when(amount > 0, amount * fraction / F.pow(F.lit(10.0), decimals)).otherwise(F.lit(0.0))


def leg_fee_usd(amount: Column, fee: Column, price: Column) -> Column:
    """USD fee of one leg: ``fee * price`` for an input leg, else 0 even without a price."""
    return F.when(amount > 0, fee * price).otherwise(F.lit(0.0))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``; null when the denominator is null or 0 (never raises)."""
    return F.when(denominator != 0, numerator / denominator)


def window_yield(fee_usd: Column, reserves_usd: Column) -> Column:
    """Yield of an aggregated window: fee / mean reserves.

    +Infinity when reserves are 0 and fees positive; null for 0/0 or null reserves.
    """
    return F.when((reserves_usd == 0) & (fee_usd > 0), F.lit(float("inf"))).otherwise(
        safe_ratio(fee_usd, reserves_usd)
    )


def is_finite(x: Column) -> Column:
    """True for a non-null value that is neither infinite nor NaN."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
