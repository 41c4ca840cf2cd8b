-- USD fee of every swap of the pair's pools, in time order.
SELECT evt_tx_hash, evt_index, pool, evt_block_time, fee_usd
FROM swap_yields
WHERE (symbol0 = '{a}' AND symbol1 = '{b}') OR (symbol0 = '{b}' AND symbol1 = '{a}')
ORDER BY evt_block_time, evt_tx_hash, evt_index
