-- Ranges around every swap's tick that no later swap of the pool left before the horizon's end.
WITH swaps AS (
    SELECT pool, evt_block_time AS ts, evt_index, evt_tx_hash, tick FROM swap_yields WHERE tick IS NOT NULL
),
opened AS (
    SELECT s.*, days, ts + days * INTERVAL 1 DAY AS until FROM swaps s, (VALUES (1), (7), (30)) h(days)
    WHERE ts + days * INTERVAL 1 DAY <= (SELECT max(ts) FROM swaps)
),
moved AS (
    SELECT o.pool, o.days, o.evt_tx_hash, o.evt_index, coalesce(max(abs(l.tick - o.tick)), 0) AS distance
    FROM opened o LEFT JOIN swaps l
      ON l.pool = o.pool AND l.ts <= o.until
     AND (l.ts, l.evt_index, l.evt_tx_hash) > (o.ts, o.evt_index, o.evt_tx_hash)
    GROUP BY ALL
)
SELECT pool, half_width, days, count(*) AS ranges, count(*) FILTER (distance <= half_width) AS survived,
       count(*) FILTER (distance <= half_width) / count(*) AS share
FROM moved, (VALUES (100), (500), (1000), (2500)) w(half_width)
GROUP BY pool, half_width, days
