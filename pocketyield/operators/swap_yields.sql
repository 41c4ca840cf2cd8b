-- Per-swap yield over the raw tables, written in DuckDB SQL as an independent
-- statement of what swap_yields computes (tests compare the two).
WITH deliveries AS (
    SELECT
        lower(trim(contract_address)) AS pool,
        lower(trim(evt_tx_hash)) AS evt_tx_hash,
        evt_index,
        evt_block_time,
        tick,
        TRY_CAST(liquidity AS DOUBLE) AS liquidity,
        TRY_CAST(amount0 AS DOUBLE) AS amount0,
        TRY_CAST(amount1 AS DOUBLE) AS amount1,
        row_number() OVER (
            PARTITION BY lower(trim(evt_tx_hash)), evt_index ORDER BY swap_events.ingest_time NULLS LAST, swap_events.evt_block_time NULLS LAST,
                     lower(trim(swap_events.contract_address)) NULLS LAST, swap_events.amount0 NULLS LAST,
                     swap_events.amount1 NULLS LAST, swap_events.liquidity NULLS LAST, swap_events.tick NULLS LAST
        ) AS delivery
    FROM swap_events
),
events AS (SELECT * FROM deliveries WHERE delivery = 1),
pools AS (
    SELECT lower(trim(pool)) AS pool, lower(trim(token0)) AS token0,
           lower(trim(token1)) AS token1, fee, tickSpacing
    FROM pool_created
),
tokens AS (
    SELECT lower(trim(contract_address)) AS token, symbol, decimals FROM erc20_tokens
),
prices AS (
    SELECT lower(trim(contract_address)) AS token, day, price FROM token_prices_daily
),
enriched AS (
    SELECT e.*, p.token0, p.token1, p.fee, p.tickSpacing,
           t0.symbol AS symbol0, t0.decimals AS decimals0,
           t1.symbol AS symbol1, t1.decimals AS decimals1,
           CAST(e.evt_block_time AS DATE) AS day,
           CAST(trunc(e.tick / p.tickSpacing) AS BIGINT) AS q
    FROM events e
    JOIN pools p ON e.pool = p.pool
    LEFT JOIN tokens t0 ON p.token0 = t0.token
    LEFT JOIN tokens t1 ON p.token1 = t1.token
    WHERE t0.decimals IS NOT NULL AND t1.decimals IS NOT NULL
),
ranged AS (
    SELECT *,
           CAST(CASE WHEN tick < 0 THEN (q - 1) * tickSpacing ELSE q * tickSpacing END AS INTEGER) AS low_tick
    FROM enriched
),
rooted AS (
    SELECT *,
           CAST(low_tick + tickSpacing AS INTEGER) AS top_tick,
           sqrt(pow(1.0001e0, tick)) AS r,
           sqrt(pow(1.0001e0, low_tick)) AS ra,
           sqrt(pow(1.0001e0, low_tick + tickSpacing)) AS rb
    FROM ranged
),
valued AS (
    SELECT r.*,
           liquidity * (rb - r) / (rb * r) / pow(10e0, decimals0) AS token0_reserve,
           liquidity * (r - ra) / pow(10e0, decimals1) AS token1_reserve,
           CASE WHEN amount0 > 0 THEN amount0 * (fee / 1000000e0) / pow(10e0, decimals0) ELSE 0e0 END AS fee0,
           CASE WHEN amount1 > 0 THEN amount1 * (fee / 1000000e0) / pow(10e0, decimals1) ELSE 0e0 END AS fee1,
           p0.price AS token0_price,
           p1.price AS token1_price
    FROM rooted r
    LEFT JOIN prices p0 ON r.token0 = p0.token AND r.day = p0.day
    LEFT JOIN prices p1 ON r.token1 = p1.token AND r.day = p1.day
),
usd AS (
    SELECT *,
           token0_reserve * token0_price AS token0_reserve_usd,
           token1_reserve * token1_price AS token1_reserve_usd,
           CASE WHEN amount0 > 0 THEN fee0 * token0_price ELSE 0e0 END AS fee0_usd,
           CASE WHEN amount1 > 0 THEN fee1 * token1_price ELSE 0e0 END AS fee1_usd
    FROM valued
)
SELECT
    evt_tx_hash, evt_index, pool, evt_block_time, token0, token1, symbol0, symbol1,
    decimals0, decimals1, fee, tickSpacing, tick, liquidity, amount0, amount1,
    low_tick, top_tick, token0_reserve, token1_reserve, fee0, fee1,
    token0_price, token1_price, token0_reserve_usd, token1_reserve_usd,
    fee0_usd, fee1_usd,
    fee0_usd + fee1_usd AS fee_usd,
    token0_reserve_usd + token1_reserve_usd AS reserves_usd,
    CASE WHEN token0_reserve_usd + token1_reserve_usd <> 0
         THEN (fee0_usd + fee1_usd) / (token0_reserve_usd + token1_reserve_usd) END AS yield_per_dollar
FROM usd
