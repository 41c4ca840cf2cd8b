-- Gain of every swap at its pool's last price within 30 minutes, per pool and day.
WITH quotes AS (
    SELECT pool, evt_block_time AS at, arg_max(tick, (evt_index, evt_tx_hash)) AS later_tick
    FROM swap_yields WHERE tick IS NOT NULL
    GROUP BY pool, evt_block_time
),
counted AS (
    SELECT *, evt_block_time + INTERVAL '30 minutes' AS until FROM swap_yields
    WHERE tick IS NOT NULL AND amount0 IS NOT NULL AND amount1 IS NOT NULL AND reserves_usd IS NOT NULL
),
valued AS (
    SELECT c.*, (amount0 * pow(1.0001e0, later_tick) + amount1) / pow(10e0, decimals1) * token1_price AS gain
    FROM counted c ASOF JOIN quotes q ON c.pool = q.pool AND c.until >= q.at
)
SELECT pool, CAST(evt_block_time AS DATE) AS day, count(*) AS swaps, sum(fee_usd) AS fee_usd, sum(gain) AS gain_usd,
       CASE WHEN avg(reserves_usd) <> 0 THEN sum(gain) / avg(reserves_usd) END AS net_yield_per_dollar
FROM valued
GROUP BY pool, CAST(evt_block_time AS DATE)
