-- Volume that the same recipients bought and sold back, per pool and day.
WITH traders AS (
    SELECT s.pool, CAST(s.evt_block_time AS DATE) AS day, f.recipient, count(*) AS swaps,
           coalesce(sum(s.amount0 / pow(10e0, s.decimals0)) FILTER (s.amount0 > 0), 0) AS sold,
           coalesce(-sum(s.amount0 / pow(10e0, s.decimals0)) FILTER (s.amount0 < 0), 0) AS bought
    FROM swap_yields s JOIN first_deliveries f USING (evt_tx_hash, evt_index)
    WHERE s.amount0 IS NOT NULL
    GROUP BY ALL
)
SELECT pool, day, CAST(sum(swaps) AS BIGINT) AS swaps, count(*) AS traders, sum(sold + bought) AS volume0,
       sum(2 * least(sold, bought)) AS round_trip0,
       CASE WHEN sum(sold + bought) <> 0 THEN sum(2 * least(sold, bought)) / sum(sold + bought) END AS round_trip_share
FROM traders
GROUP BY pool, day
