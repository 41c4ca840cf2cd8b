-- Long form of the pair's windows: one row per window and metric.
SELECT pool, evt_block_time, metric, value
FROM (
    SELECT pool, evt_block_time, 'fee_usd' AS metric, fee_usd AS value FROM pair_windows
    UNION ALL SELECT pool, evt_block_time, 'reserves_usd', reserves_usd FROM pair_windows
    UNION ALL SELECT pool, evt_block_time, 'yield_per_dollar', yield_per_dollar FROM pair_windows
) long
ORDER BY pool, evt_block_time, metric
