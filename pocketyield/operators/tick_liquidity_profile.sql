-- Swaps and active liquidity per pool and tick range.
SELECT pool, low_tick, top_tick, count(*) AS swaps, avg(liquidity) AS mean_liquidity,
       min(liquidity) AS min_liquidity, max(liquidity) AS max_liquidity,
       min(evt_block_time) AS first_seen, max(evt_block_time) AS last_seen
FROM swap_yields
WHERE low_tick IS NOT NULL
GROUP BY pool, low_tick, top_tick
