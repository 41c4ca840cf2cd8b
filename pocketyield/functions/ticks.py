"""Tick arithmetic of concentrated-liquidity pools.

A tick ``t`` stands for the raw price ``1.0001^t`` (raw token1 units per raw
token0 unit, not adjusted for decimals). Liquidity is provided in ranges whose
ends are multiples of the pool's tick spacing ``s``.

Two range rules are offered:

- ``"compat"`` (default): with ``q = trunc(t / s)``, ``low = q*s`` for
  ``t >= 0`` and ``(q-1)*s`` for ``t < 0``. A negative tick that is an exact
  multiple of ``s`` therefore gets the range just below it (tick -60 with
  spacing 60 gives -120..-60). The yield tables are defined with this rule.
- ``"floor"``: the half-open bucket holding the tick, ``low = t - pmod(t, s)``.

Both give ``top = low + s``; they differ only for negative exact multiples.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

TICK_BASE = 1.0001  # price ratio between adjacent ticks
TICK_RULES = ("compat", "floor")


def tick_price(tick: Column) -> Column:
    """Raw price implied by a tick: ``1.0001 ^ tick`` (null for a null tick)."""
    return F.pow(F.lit(TICK_BASE), tick)


def low_tick(tick: Column, spacing: Column, rule: str = "compat") -> Column:
    """Lower end of the spacing-wide range holding ``tick`` under ``rule``.

    Null when the spacing is missing or not positive, instead of a division error.
    """
    valid = spacing > 0
    if rule == "floor":
        return F.when(valid, tick - F.pmod(tick, spacing))
    if rule == "compat":
        # tick % spacing keeps the dividend's sign, so tick - rem = trunc(tick/s)*s.
        truncated = tick - (tick % spacing)
        return F.when(valid, F.when(tick < 0, truncated - spacing).otherwise(truncated))
    raise ValueError(f"unknown tick rule {rule!r}; expected one of {TICK_RULES}")


def tick_range(tick: Column, spacing: Column, rule: str = "compat") -> tuple[Column, Column]:
    """``(low_tick, top_tick)`` of the range holding ``tick``; ``top = low + spacing``."""
    low = low_tick(tick, spacing, rule)
    return low, low + spacing


def sqrt_price(tick: Column) -> Column:
    """Square root of the raw tick price."""
    return F.sqrt(tick_price(tick))


def token0_reserve(liquidity: Column, r: Column, rb: Column, decimals0: Column) -> Column:
    """Whole token0 units that liquidity ``L`` holds between price root ``r`` and top root ``rb``.

    ``L * (rb - r) / (rb * r) / 10^decimals0``.
    """
    return liquidity * (rb - r) / (rb * r) / F.pow(F.lit(10.0), decimals0)


def token1_reserve(liquidity: Column, r: Column, ra: Column, decimals1: Column) -> Column:
    """Whole token1 units that liquidity ``L`` holds between low root ``ra`` and price root ``r``.

    ``L * (r - ra) / 10^decimals1``.
    """
    return liquidity * (r - ra) / F.pow(F.lit(10.0), decimals1)
