-- Newest complete window (view window_yields) of every pool, with the pair label.
SELECT pool, evt_block_time, symbol0, symbol1, fee_usd, reserves_usd, low_tick, top_tick, yield_per_dollar,
       symbol0 || '_' || symbol1 AS pair
FROM window_yields
QUALIFY row_number() OVER (PARTITION BY pool ORDER BY evt_block_time DESC) = 1
