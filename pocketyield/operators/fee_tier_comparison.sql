-- Fee tiers of each token pair and day ranked by daily yield (view daily_pool_yields).
WITH d AS (
    SELECT y.pool, CAST(y.evt_block_time AS DATE) AS day, y.yield_per_dollar,
           lower(trim(p.token0)) AS token0, lower(trim(p.token1)) AS token1, p.fee
    FROM daily_pool_yields y JOIN pool_created p ON y.pool = lower(trim(p.pool))
    WHERE isfinite(y.yield_per_dollar)
)
SELECT token0, token1, day, pool, fee, yield_per_dollar,
       CAST(count(*) OVER (PARTITION BY token0, token1, day) AS INTEGER) AS tiers,
       CAST(row_number() OVER (PARTITION BY token0, token1, day ORDER BY yield_per_dollar DESC, fee) AS INTEGER) AS rank
FROM d
