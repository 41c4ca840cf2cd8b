-- Every non-empty pool window of the per-swap rows (view swap_yields), width
-- given as a DuckDB interval, with the window's fee, mean reserves, tick span
-- and yield (infinity for positive fees over zero reserves, null for 0/0).
WITH windows AS (
    SELECT
        pool,
        time_bucket(INTERVAL '{width}', evt_block_time) AS evt_block_time,
        symbol0, symbol1,
        count(*) AS swaps,
        coalesce(sum(fee_usd), 0e0) AS fee_usd,
        avg(reserves_usd) AS reserves_usd,
        min(low_tick) AS low_tick,
        max(top_tick) AS top_tick
    FROM swap_yields
    GROUP BY pool, time_bucket(INTERVAL '{width}', evt_block_time), symbol0, symbol1
)
SELECT pool, evt_block_time, symbol0, symbol1, swaps, fee_usd, reserves_usd, low_tick, top_tick,
       CASE WHEN reserves_usd = 0 AND fee_usd > 0 THEN 'Infinity'::DOUBLE
            WHEN reserves_usd <> 0 THEN fee_usd / reserves_usd END AS yield_per_dollar
FROM windows
