-- Prices spread from stable tokens through each hour's trades, step by step; every step keeps all earlier rows.
SELECT token, hour, price, hops FROM (
WITH RECURSIVE stable AS (
    SELECT lower(trim(contract_address)) AS token FROM token_prices_daily
    GROUP BY ALL HAVING min(price) >= 0.95 AND max(price) <= 1.05
),
legs AS (
    SELECT date_trunc('hour', evt_block_time) AS hour, token0 AS token, token1 AS other,
           abs(amount0) / pow(10e0, decimals0) AS own, abs(amount1) / pow(10e0, decimals1) AS paid
    FROM swap_yields WHERE amount0 <> 0 AND amount1 <> 0
    UNION ALL
    SELECT date_trunc('hour', evt_block_time), token1, token0,
           abs(amount1) / pow(10e0, decimals1), abs(amount0) / pow(10e0, decimals0)
    FROM swap_yields WHERE amount0 <> 0 AND amount1 <> 0
),
trades AS MATERIALIZED (SELECT hour, token, other, sum(own) AS own, sum(paid) AS paid FROM legs GROUP BY ALL),
priced AS (
    SELECT 0 AS step, t.token, t.hour, coalesce(p.price, 1e0) AS price, 0 AS hops
    FROM (SELECT DISTINCT token, hour FROM trades WHERE token IN (SELECT token FROM stable)) t
    LEFT JOIN token_prices_daily p ON lower(trim(p.contract_address)) = t.token AND p.day = CAST(t.hour AS DATE)
    UNION ALL
    SELECT step, token, hour, price, hops FROM (
        WITH fresh AS (
            SELECT r.step + 1 AS step, t.token, t.hour, sum(t.paid * r.price) / sum(t.own) AS price
            FROM trades t JOIN priced r ON r.hour = t.hour AND r.token = t.other AND r.hops = r.step
            WHERE NOT EXISTS (FROM priced k WHERE k.token = t.token AND k.hour = t.hour)
            GROUP BY r.step, t.token, t.hour
        )
        SELECT step, token, hour, price, step AS hops FROM fresh
        UNION ALL
        SELECT step + 1, token, hour, price, hops FROM priced WHERE EXISTS (FROM fresh)
    )
)
SELECT token, hour, price, hops FROM priced WHERE step = (SELECT max(step) FROM priced)
)
