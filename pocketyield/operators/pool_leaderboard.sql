-- The {k} pools with the highest finite daily yield of each day (view daily_pool_yields).
SELECT day, rank, pool, symbol0, symbol1, yield_per_dollar FROM (
    SELECT CAST(evt_block_time AS DATE) AS day, pool, symbol0, symbol1, yield_per_dollar,
           CAST(row_number() OVER (PARTITION BY CAST(evt_block_time AS DATE) ORDER BY yield_per_dollar DESC, pool) AS INTEGER) AS rank
    FROM daily_pool_yields WHERE isfinite(yield_per_dollar)
) WHERE rank <= {k}
