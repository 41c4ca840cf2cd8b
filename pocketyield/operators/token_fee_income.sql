-- Daily USD fees paid in each token by swaps that sold it into a pool.
WITH legs AS (
    SELECT token0 AS token, CAST(evt_block_time AS DATE) AS day, symbol0 AS symbol, fee0_usd AS fee_usd
    FROM swap_yields WHERE amount0 > 0
    UNION ALL
    SELECT token1, CAST(evt_block_time AS DATE), symbol1, fee1_usd FROM swap_yields WHERE amount1 > 0
)
SELECT token, day, symbol, count(*) AS swaps, coalesce(sum(fee_usd), 0e0) AS fee_usd
FROM legs GROUP BY token, day, symbol
