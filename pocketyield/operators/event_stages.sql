-- First deliveries (view first_deliveries) with pool attributes, tick ranges
-- under both rules, raw prices, and token metadata; unknown pools kept with nulls.
WITH pools AS (
    SELECT lower(trim(pool)) AS pool, lower(trim(token0)) AS token0, lower(trim(token1)) AS token1, fee, tickSpacing
    FROM pool_created
),
tokens AS (SELECT lower(trim(contract_address)) AS token, symbol, decimals FROM erc20_tokens),
joined AS (
    SELECT e.evt_tx_hash, e.evt_index, e.contract_address AS pool, e.evt_block_time, e.tick,
           TRY_CAST(e.liquidity AS DOUBLE) AS liquidity,
           TRY_CAST(e.amount0 AS DOUBLE) AS amount0, TRY_CAST(e.amount1 AS DOUBLE) AS amount1,
           p.pool IS NOT NULL AS known_pool, p.fee, p.tickSpacing, p.token0, p.token1,
           t0.symbol AS symbol0, t0.decimals AS decimals0, t1.symbol AS symbol1, t1.decimals AS decimals1,
           CAST(trunc(e.tick / p.tickSpacing) AS BIGINT) AS q
    FROM first_deliveries e
    LEFT JOIN pools p ON e.contract_address = p.pool
    LEFT JOIN tokens t0 ON p.token0 = t0.token
    LEFT JOIN tokens t1 ON p.token1 = t1.token
)
SELECT *,
       CAST(CASE WHEN tick < 0 THEN (q - 1) * tickSpacing ELSE q * tickSpacing END AS INTEGER) AS low_tick_compat,
       CAST(floor(tick / tickSpacing) * tickSpacing AS INTEGER) AS low_tick_floor
FROM joined
