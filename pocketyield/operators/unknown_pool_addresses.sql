-- Feed addresses without a pool creation record.
SELECT lower(trim(contract_address)) AS contract_address,
       count(DISTINCT (lower(trim(evt_tx_hash)), evt_index)) AS events, count(*) AS rows,
       min(evt_block_time) AS first_seen, max(evt_block_time) AS last_seen
FROM swap_events
WHERE lower(trim(contract_address)) NOT IN (SELECT lower(trim(pool)) FROM pool_created)
GROUP BY lower(trim(contract_address))
