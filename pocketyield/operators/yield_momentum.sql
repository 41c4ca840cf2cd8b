-- Trailing 24-hour means of yield and mid tick over each pool's finite-yield windows.
WITH f AS (
    SELECT pool, evt_block_time, yield_per_dollar, (low_tick + top_tick) / 2e0 AS mid_tick
    FROM window_yields WHERE isfinite(yield_per_dollar)
),
t AS (
    SELECT *,
        count(*) OVER w AS trailing_windows,
        avg(yield_per_dollar) OVER w AS trailing_mean_yield,
        avg(mid_tick) OVER w AS trailing_mean_mid_tick
    FROM f
    WINDOW w AS (PARTITION BY pool ORDER BY evt_block_time RANGE BETWEEN INTERVAL '86399 seconds' PRECEDING AND CURRENT ROW)
)
SELECT pool, evt_block_time, yield_per_dollar, trailing_windows, trailing_mean_yield,
       yield_per_dollar - trailing_mean_yield AS yield_trend, mid_tick, trailing_mean_mid_tick,
       mid_tick - trailing_mean_mid_tick AS tick_trend
FROM t
