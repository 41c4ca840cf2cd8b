-- Complete windows: the window aggregates (view window_aggregates) with no
-- null output column.
SELECT pool, evt_block_time, symbol0, symbol1, fee_usd, reserves_usd, low_tick, top_tick, yield_per_dollar
FROM window_aggregates
WHERE pool IS NOT NULL AND symbol0 IS NOT NULL AND symbol1 IS NOT NULL
  AND reserves_usd IS NOT NULL AND low_tick IS NOT NULL AND top_tick IS NOT NULL
  AND yield_per_dollar IS NOT NULL
