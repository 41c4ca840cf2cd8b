-- One row per swap event (transaction hash compared case-insensitively, log
-- index): the delivery with the earliest ingest_time, canonical addresses,
-- and the number of source rows of the event.
WITH ranked AS (
    SELECT
        lower(trim(contract_address)) AS contract_address,
        lower(trim(evt_tx_hash)) AS evt_tx_hash,
        evt_index, evt_block_time, evt_block_number,
        lower(trim(sender)) AS sender,
        lower(trim(recipient)) AS recipient,
        amount0, amount1, sqrt_price_x96, liquidity, tick, ingest_time,
        row_number() OVER (PARTITION BY lower(trim(evt_tx_hash)), evt_index ORDER BY swap_events.ingest_time NULLS LAST, swap_events.evt_block_time NULLS LAST,
                     lower(trim(swap_events.contract_address)) NULLS LAST, swap_events.amount0 NULLS LAST,
                     swap_events.amount1 NULLS LAST, swap_events.liquidity NULLS LAST, swap_events.tick NULLS LAST) AS delivery,
        count(*) OVER (PARTITION BY lower(trim(evt_tx_hash)), evt_index) AS deliveries
    FROM swap_events
)
SELECT contract_address, evt_tx_hash, evt_index, evt_block_time, evt_block_number, sender, recipient,
       amount0, amount1, sqrt_price_x96, liquidity, tick, ingest_time, CAST(deliveries AS INTEGER) AS deliveries
FROM ranked
WHERE delivery = 1
