-- Daily USD input volume, swaps and fees per pool (view swap_yields).
WITH v AS (
    SELECT pool, CAST(evt_block_time AS DATE) AS day, fee_usd,
           (CASE WHEN amount0 > 0 THEN amount0 / pow(10e0, decimals0) * token0_price ELSE 0e0 END)
         + (CASE WHEN amount1 > 0 THEN amount1 / pow(10e0, decimals1) * token1_price ELSE 0e0 END) AS value
    FROM swap_yields
)
SELECT pool, day, count(*) AS swaps, count(value) AS priced_swaps,
       coalesce(sum(value), 0e0) AS volume_usd, coalesce(sum(fee_usd), 0e0) AS fee_usd
FROM v GROUP BY pool, day
