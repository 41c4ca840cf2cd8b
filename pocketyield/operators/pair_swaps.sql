-- Per-swap rows (view swap_yields) of the pair's pools with their total USD fee.
SELECT evt_tx_hash, evt_index, pool, evt_block_time, symbol0, symbol1, tick, low_tick, top_tick, liquidity,
       token0_reserve_usd, token1_reserve_usd, fee0_usd, fee1_usd, fee0_usd + fee1_usd AS fee_usd,
       yield_per_dollar, symbol0 || '_' || symbol1 AS pair
FROM swap_yields
WHERE (symbol0 = '{a}' AND symbol1 = '{b}') OR (symbol0 = '{b}' AND symbol1 = '{a}')
