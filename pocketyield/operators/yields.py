"""Per-swap yield: tick range, active reserves, fees, USD values and yield per dollar.

Plan shape for the full chain (``swap_yields``): one shuffle to keep the first
delivery of each event, then map-side work only -- a broadcast lookup of the
pool dimension (already joined to both tokens), column arithmetic fused into
one code-generated stage, and two broadcast lookups of the daily price table.
Every step below is also exposed on its own, because reports and quality
checks stop at different points of the chain.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pocketyield.functions import amounts, ticks
from pocketyield.functions.addresses import canonical
from pocketyield.functions.timebuckets import utc_day
from pocketyield.operators import dimensions
from pocketyield.operators.dedup import all_deliveries, first_deliveries
from pocketyield import session
from pocketyield.operators.joins import fits_broadcast, lookup_join
from pocketyield.sources.schemas import SWAP_YIELD_COLUMNS
from pocketyield.sources.tables import SwapTables

KEY = ["evt_tx_hash", "evt_index"]
EVENT_POOL_COLUMNS = ["pool", "fee", "tickSpacing", "token0", "token1"]
EVENT_TOKEN_COLUMNS = [*EVENT_POOL_COLUMNS, "symbol0", "decimals0", "symbol1", "decimals1"]


def events_by_pool(swap_events: DataFrame) -> DataFrame:
    """First deliveries with the emitting contract renamed to ``pool``."""
    return first_deliveries(swap_events).withColumnRenamed("contract_address", "pool")


def join_pools(swap_events: DataFrame, pool_created: DataFrame) -> DataFrame:
    """Every event with its pool's fee tier, spacing and tokens (nulls for an unknown pool)."""
    events = events_by_pool(swap_events).select(*KEY, "pool")
    pools = dimensions.normalize_pools(pool_created)
    return lookup_join(events, pools, ["pool"], "left").select(*KEY, *EVENT_POOL_COLUMNS)


def join_tokens(swap_events: DataFrame, pool_created: DataFrame, erc20_tokens: DataFrame) -> DataFrame:
    """Every event with pool attributes plus both tokens' symbols and decimals (nulls when unknown)."""
    events = events_by_pool(swap_events).select(*KEY, "pool")
    meta = dimensions.pool_token_metadata(pool_created, erc20_tokens).drop("pair")
    return lookup_join(events, meta, ["pool"], "left").select(*KEY, *EVENT_TOKEN_COLUMNS)


def filter_known_tokens(swap_events: DataFrame, pool_created: DataFrame, erc20_tokens: DataFrame) -> DataFrame:
    """Events whose pool is known and whose two tokens both have decimals."""
    events = events_by_pool(swap_events).select(*KEY, "pool")
    meta = dimensions.known_pools(pool_created, erc20_tokens).drop("pair")
    return lookup_join(events, meta, ["pool"], "inner").select(*KEY, *EVENT_TOKEN_COLUMNS)


def swap_math(rule: str = "compat") -> dict[str, Column]:
    """Every per-swap column computed from the raw event and pool/token attributes, as expressions.

    Expressions refer only to input columns (raw ``liquidity``, ``amount0``,
    ``amount1``, ``tick``, ``tickSpacing``, ``fee``, ``decimals0/1``,
    ``evt_block_time``), so the whole set is one projection; shared terms
    such as the square roots are computed once by subexpression elimination.
    """
    liquidity = amounts.raw_number("liquidity")
    amount0, amount1 = amounts.raw_number("amount0"), amounts.raw_number("amount1")
    tick, spacing = F.col("tick"), F.col("tickSpacing")
    low, top = ticks.tick_range(tick, spacing, rule)
    price, low_price, top_price = ticks.tick_price(tick), ticks.tick_price(low), ticks.tick_price(top)
    r, ra, rb = F.sqrt(price), F.sqrt(low_price), F.sqrt(top_price)
    fraction = amounts.fee_fraction(F.col("fee"))
    d0, d1 = F.col("decimals0"), F.col("decimals1")
    return {
        "liquidity": liquidity,
        "amount0": amount0,
        "amount1": amount1,
        "low_tick": low,
        "top_tick": top,
        "price": price,
        "low_tick_price": low_price,
        "top_tick_price": top_price,
        "sqrt_price": r,
        "sqrt_low_tick_price": ra,
        "sqrt_top_tick_price": rb,
        "token0_reserve": ticks.token0_reserve(liquidity, r, rb, d0),
        "token1_reserve": ticks.token1_reserve(liquidity, r, ra, d1),
        "fee_fraction": fraction,
        "fee0": amounts.leg_fee(amount0, fraction, d0),
        "fee1": amounts.leg_fee(amount1, fraction, d1),
    }


def with_tick_range(df: DataFrame, rule: str = "compat") -> DataFrame:
    """Adds ``low_tick`` and ``top_tick`` from ``tick`` and ``tickSpacing``."""
    low, top = ticks.tick_range(F.col("tick"), F.col("tickSpacing"), rule)
    return df.withColumns({"low_tick": low, "top_tick": top})


def with_range_prices(df: DataFrame) -> DataFrame:
    """Adds raw prices at the tick and both range ends, and their square roots (needs the range)."""
    price = ticks.tick_price(F.col("tick"))
    low_price, top_price = ticks.tick_price(F.col("low_tick")), ticks.tick_price(F.col("top_tick"))
    return df.withColumns(
        {
            "price": price,
            "low_tick_price": low_price,
            "top_tick_price": top_price,
            "sqrt_price": F.sqrt(price),
            "sqrt_low_tick_price": F.sqrt(low_price),
            "sqrt_top_tick_price": F.sqrt(top_price),
        }
    )


def with_day_prices(df: DataFrame, token_prices_daily: DataFrame) -> DataFrame:
    """Adds the UTC ``day`` and each token's USD price on exactly that day (null when absent)."""
    prices = dimensions.daily_prices(token_prices_daily)
    p0 = prices.select(F.col("token").alias("token0"), "day", F.col("price").alias("token0_price"))
    p1 = prices.select(F.col("token").alias("token1"), "day", F.col("price").alias("token1_price"))
    if "day" not in df.columns:
        df = df.withColumn("day", utc_day("evt_block_time"))
    small = fits_broadcast(prices, session.broadcast_max_rows(df.sparkSession))
    df = lookup_join(df, p0, ["token0", "day"], "left", small=small)
    return lookup_join(df, p1, ["token1", "day"], "left", small=small)


def with_usd_values(df: DataFrame) -> DataFrame:
    """Adds USD reserves and fees per leg, their totals and the yield per dollar (one projection)."""
    p0, p1 = F.col("token0_price"), F.col("token1_price")
    reserve0, reserve1 = F.col("token0_reserve") * p0, F.col("token1_reserve") * p1
    fee0 = amounts.leg_fee_usd(F.col("amount0"), F.col("fee0"), p0)
    fee1 = amounts.leg_fee_usd(F.col("amount1"), F.col("fee1"), p1)
    fee_usd, reserves_usd = fee0 + fee1, reserve0 + reserve1
    return df.withColumns(
        {
            "token0_reserve_usd": reserve0,
            "token1_reserve_usd": reserve1,
            "fee0_usd": fee0,
            "fee1_usd": fee1,
            "fee_usd": fee_usd,
            "reserves_usd": reserves_usd,
            "yield_per_dollar": amounts.safe_ratio(fee_usd, reserves_usd),
        }
    )


def known_pool_swaps(tables: SwapTables, rule: str = "compat", events: DataFrame | None = None) -> DataFrame:
    """First deliveries of pools in the pool table, with pool attributes and the tick range."""
    pools = dimensions.normalize_pools(tables.pool_created)
    if events is None:
        events = first_deliveries(tables.swap_events)
    df = lookup_join(events.withColumnRenamed("contract_address", "pool"), pools, ["pool"], "inner")
    return with_tick_range(df, rule)


def known_token_swaps(
    tables: SwapTables,
    rule: str = "compat",
    pools: DataFrame | None = None,
    events: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """First deliveries of known pools whose tokens both have decimals, with reserves and fees in tokens.

    ``pools`` (column ``pool``) restricts the pool dimension, and the feed to
    events delivered for one of these pools before repeats are removed; ``events`` replaces the deduplicated feed (for input that is already
    one row per event, such as a stream that drops repeats itself). With
    ``how="left"``, events of other pools stay, without tokens.
    """
    meta = dimensions.known_pools(tables.pool_created, tables.erc20_tokens).drop("pair")
    if pools is not None:
        meta = meta.join(pools.select("pool").distinct(), "pool", "left_semi")
    if events is None:
        feed = tables.swap_events
        if pools is not None:
            named = feed.select(*KEY, canonical("contract_address").alias("pool"))
            feed = all_deliveries(feed, lookup_join(named, meta.select("pool"), ["pool"], "left_semi"))
        events = first_deliveries(feed)
    df = lookup_join(events.withColumnRenamed("contract_address", "pool"), meta, ["pool"], how)
    return df.withColumns({**swap_math(rule), "day": utc_day("evt_block_time")})


def valued_swaps(
    tables: SwapTables,
    rule: str = "compat",
    pools: DataFrame | None = None,
    events: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """``known_token_swaps`` plus each token's USD price of the day, USD values and yield per dollar."""
    df = known_token_swaps(tables, rule, pools, events, how)
    return with_usd_values(with_day_prices(df, tables.token_prices_daily))


def swap_yields(
    tables: SwapTables,
    rule: str = "compat",
    pools: DataFrame | None = None,
    events: DataFrame | None = None,
    how: str = "inner",
) -> DataFrame:
    """The per-swap yield table: one row per event of a known pool with known token decimals.

    With ``how="left"``, events of other pools stay as well, with null tokens and values.
    """
    return valued_swaps(tables, rule, pools, events, how).select(*SWAP_YIELD_COLUMNS)


def event_inputs() -> list[str | Column]:
    """What the per-swap table needs of a normalized event: key, pool, time, tick, and raw amounts as numbers."""
    numbers = [amounts.raw_number(c).alias(c) for c in ("liquidity", "amount0", "amount1")]
    return [*KEY, "contract_address", "evt_block_time", "tick", *numbers]


def lookups_fit_broadcast(tables: SwapTables) -> bool:
    """True when ``swap_yields`` looks up pools and prices without moving the events."""
    dims = dimensions.known_pools(tables.pool_created, tables.erc20_tokens), dimensions.daily_prices(tables.token_prices_daily)
    return all(fits_broadcast(dim, session.broadcast_max_rows(dim.sparkSession)) for dim in dims)


def input_value_usd() -> Column:
    """USD value paid into the pool: sum over input legs of ``amount / 10^decimals * price``."""
    leg0 = F.when(
        F.col("amount0") > 0, amounts.scale_decimals(F.col("amount0"), F.col("decimals0")) * F.col("token0_price")
    ).otherwise(F.lit(0.0))
    leg1 = F.when(
        F.col("amount1") > 0, amounts.scale_decimals(F.col("amount1"), F.col("decimals1")) * F.col("token1_price")
    ).otherwise(F.lit(0.0))
    return leg0 + leg1
