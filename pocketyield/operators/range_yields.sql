-- Yield per dollar per pool and tick range over the period; finite yields only.
WITH ranges AS (
    SELECT pool, low_tick, top_tick, count(*) AS swaps, sum(fee_usd) AS fee_usd, avg(reserves_usd) AS reserves_usd
    FROM swap_yields
    WHERE low_tick IS NOT NULL
    GROUP BY pool, low_tick, top_tick
)
SELECT pool, low_tick, top_tick, swaps, fee_usd, reserves_usd, fee_usd / reserves_usd AS yield_per_dollar
FROM ranges
WHERE reserves_usd <> 0 AND fee_usd IS NOT NULL AND isfinite(fee_usd / reserves_usd)
