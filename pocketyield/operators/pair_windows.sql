-- Window rows (view window_yields) of the pools whose symbols are the pair's, either order.
SELECT pool, evt_block_time, symbol0, symbol1, fee_usd, reserves_usd, low_tick, top_tick, yield_per_dollar,
       symbol0 || '_' || symbol1 AS pair
FROM window_yields
WHERE (symbol0 = '{a}' AND symbol1 = '{b}') OR (symbol0 = '{b}' AND symbol1 = '{a}')
