"""Declared schemas of the raw input tables and of the tables the jobs write.

Raw amounts, liquidity and sqrt prices are decimal integer strings because they
exceed BIGINT (liquidity is an unsigned 128-bit number). Event times are
TIMESTAMP_NTZ holding UTC, so day and window boundaries never depend on the
session time zone.
"""

from pyspark.sql import types as T

SWAP_EVENTS = T.StructType(
    [
        T.StructField("contract_address", T.StringType()),
        T.StructField("evt_tx_hash", T.StringType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("evt_block_time", T.TimestampNTZType()),
        T.StructField("evt_block_number", T.LongType()),
        T.StructField("sender", T.StringType()),
        T.StructField("recipient", T.StringType()),
        T.StructField("amount0", T.StringType()),
        T.StructField("amount1", T.StringType()),
        T.StructField("sqrt_price_x96", T.StringType()),
        T.StructField("liquidity", T.StringType()),
        T.StructField("tick", T.IntegerType()),
        T.StructField("ingest_time", T.TimestampNTZType()),
    ]
)

POOL_CREATED = T.StructType(
    [
        T.StructField("pool", T.StringType()),
        T.StructField("token0", T.StringType()),
        T.StructField("token1", T.StringType()),
        T.StructField("fee", T.IntegerType()),
        T.StructField("tickSpacing", T.IntegerType()),
        T.StructField("contract_address", T.StringType()),
        T.StructField("evt_tx_hash", T.StringType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("evt_block_time", T.TimestampNTZType()),
        T.StructField("evt_block_number", T.LongType()),
        T.StructField("blockchain", T.StringType()),
    ]
)

ERC20_TOKENS = T.StructType(
    [
        T.StructField("contract_address", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("decimals", T.IntegerType()),
        T.StructField("blockchain", T.StringType()),
    ]
)

TOKEN_PRICES_DAILY = T.StructType(
    [
        T.StructField("contract_address", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("blockchain", T.StringType()),
    ]
)

TRACKED_POOLS = T.StructType(
    [
        T.StructField("pool_address", T.StringType()),
        T.StructField("note", T.StringType()),
        T.StructField("added_at", T.TimestampNTZType()),
    ]
)

RAW_SCHEMAS = {
    "swap_events": SWAP_EVENTS,
    "pool_created": POOL_CREATED,
    "erc20_tokens": ERC20_TOKENS,
    "token_prices_daily": TOKEN_PRICES_DAILY,
    "tracked_pools": TRACKED_POOLS,
}

# Per-swap yield table, in output order.
SWAP_YIELDS = T.StructType(
    [
        T.StructField("evt_tx_hash", T.StringType()),
        T.StructField("evt_index", T.LongType()),
        T.StructField("pool", T.StringType()),
        T.StructField("evt_block_time", T.TimestampNTZType()),
        T.StructField("token0", T.StringType()),
        T.StructField("token1", T.StringType()),
        T.StructField("symbol0", T.StringType()),
        T.StructField("symbol1", T.StringType()),
        T.StructField("decimals0", T.IntegerType()),
        T.StructField("decimals1", T.IntegerType()),
        T.StructField("fee", T.IntegerType()),
        T.StructField("tickSpacing", T.IntegerType()),
        T.StructField("tick", T.IntegerType()),
        T.StructField("liquidity", T.DoubleType()),
        T.StructField("amount0", T.DoubleType()),
        T.StructField("amount1", T.DoubleType()),
        T.StructField("low_tick", T.IntegerType()),
        T.StructField("top_tick", T.IntegerType()),
        T.StructField("token0_reserve", T.DoubleType()),
        T.StructField("token1_reserve", T.DoubleType()),
        T.StructField("fee0", T.DoubleType()),
        T.StructField("fee1", T.DoubleType()),
        T.StructField("token0_price", T.DoubleType()),
        T.StructField("token1_price", T.DoubleType()),
        T.StructField("token0_reserve_usd", T.DoubleType()),
        T.StructField("token1_reserve_usd", T.DoubleType()),
        T.StructField("fee0_usd", T.DoubleType()),
        T.StructField("fee1_usd", T.DoubleType()),
        T.StructField("fee_usd", T.DoubleType()),
        T.StructField("reserves_usd", T.DoubleType()),
        T.StructField("yield_per_dollar", T.DoubleType()),
    ]
)

# Per-pool time-window table, in output order.
WINDOW_YIELDS = T.StructType(
    [
        T.StructField("pool", T.StringType()),
        T.StructField("evt_block_time", T.TimestampNTZType()),
        T.StructField("symbol0", T.StringType()),
        T.StructField("symbol1", T.StringType()),
        T.StructField("fee_usd", T.DoubleType()),
        T.StructField("reserves_usd", T.DoubleType()),
        T.StructField("low_tick", T.IntegerType()),
        T.StructField("top_tick", T.IntegerType()),
        T.StructField("yield_per_dollar", T.DoubleType()),
    ]
)

SWAP_YIELD_COLUMNS = [f.name for f in SWAP_YIELDS.fields]
WINDOW_YIELD_COLUMNS = [f.name for f in WINDOW_YIELDS.fields]
