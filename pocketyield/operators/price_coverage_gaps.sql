-- Token-days swaps needed a USD price for that the price table lacks.
WITH legs AS (
    SELECT token0 AS token, CAST(evt_block_time AS DATE) AS day, symbol0 AS symbol
    FROM swap_yields WHERE token0_price IS NULL
    UNION ALL
    SELECT token1, CAST(evt_block_time AS DATE), symbol1 FROM swap_yields WHERE token1_price IS NULL
)
SELECT token, day, symbol, count(*) AS swaps FROM legs GROUP BY token, day, symbol
