-- Ranges (view range_yields) beating the plain mean of their pool's range yields.
SELECT * FROM (
    SELECT *, avg(yield_per_dollar) OVER (PARTITION BY pool) AS pool_mean_yield FROM range_yields
) WHERE yield_per_dollar > pool_mean_yield
