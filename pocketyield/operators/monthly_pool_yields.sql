-- Per pool and calendar month: fee, mean per-swap reserves, yield and the
-- yield annualised by the days of the month.
WITH m AS (
    SELECT pool, CAST(date_trunc('month', evt_block_time) AS DATE) AS month, symbol0, symbol1,
           count(*) AS swaps, coalesce(sum(fee_usd), 0e0) AS fee_usd, avg(reserves_usd) AS reserves_usd
    FROM swap_yields
    GROUP BY ALL
),
r AS (
    SELECT *, CASE WHEN reserves_usd = 0 AND fee_usd > 0 THEN 'Infinity'::DOUBLE
                   WHEN reserves_usd <> 0 THEN fee_usd / reserves_usd END AS yield_per_dollar
    FROM m
)
SELECT pool, month, symbol0, symbol1, swaps, fee_usd, reserves_usd, yield_per_dollar,
       yield_per_dollar * 365e0 / day(last_day(month)) AS annualized_yield
FROM r
WHERE pool IS NOT NULL AND symbol0 IS NOT NULL AND symbol1 IS NOT NULL AND reserves_usd IS NOT NULL
  AND yield_per_dollar IS NOT NULL
