-- Each window against its pool's previous window.
WITH l AS (
    SELECT pool, evt_block_time, yield_per_dollar,
           lag(evt_block_time) OVER (PARTITION BY pool ORDER BY evt_block_time) AS prev_start,
           lag(yield_per_dollar) OVER (PARTITION BY pool ORDER BY evt_block_time) AS prev_yield
    FROM window_yields
)
SELECT pool, evt_block_time, yield_per_dollar, prev_start, prev_yield,
       CAST(date_diff('minute', prev_start, evt_block_time) AS BIGINT) AS gap_minutes,
       CASE WHEN isfinite(yield_per_dollar) AND isfinite(prev_yield) THEN yield_per_dollar - prev_yield END AS yield_change
FROM l
