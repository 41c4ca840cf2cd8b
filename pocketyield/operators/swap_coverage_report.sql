-- Per feed address: rows, events, pool and token knowledge, and yield-stage counts.
WITH src AS (
    SELECT lower(trim(contract_address)) AS pool, lower(trim(evt_tx_hash)) AS tx, evt_index FROM swap_events
),
feed AS (
    SELECT pool, count(*) AS rows, count(DISTINCT (tx, evt_index)) AS events FROM src GROUP BY pool
),
meta AS (SELECT pool, decimals0 IS NOT NULL AND decimals1 IS NOT NULL AS known_tokens FROM pool_token_metadata),
stages AS (
    SELECT pool, count(fee_usd) AS with_fee, count(reserves_usd) AS with_reserves FROM swap_yields GROUP BY pool
),
zero AS (
    SELECT contract_address AS pool, count(*) FILTER (WHERE TRY_CAST(liquidity AS DOUBLE) = 0) AS zero_liquidity
    FROM first_deliveries GROUP BY contract_address
)
SELECT f.pool, f.rows, f.events, m.pool IS NOT NULL AS known_pool, coalesce(m.known_tokens, false) AS known_tokens,
       coalesce(s.with_fee, 0) AS with_fee, coalesce(s.with_reserves, 0) AS with_reserves,
       coalesce(z.zero_liquidity, 0) AS zero_liquidity
FROM feed f
LEFT JOIN meta m ON f.pool = m.pool
LEFT JOIN stages s ON f.pool = s.pool
LEFT JOIN zero z ON f.pool = z.pool
