-- The best split of a budget over tick ranges: fund from the highest first-dollar yield down,
-- as long as the common level still gives the next range a deposit.
WITH candidates AS (
    SELECT pool, low_tick, top_tick, fee_usd, reserves_usd, sqrt(fee_usd) * sqrt(reserves_usd) AS weight
    FROM range_yields WHERE fee_usd > 0 AND reserves_usd > 0
),
running AS (
    SELECT *, ({budget} + sum(reserves_usd) OVER w) / sum(weight) OVER w AS level
    FROM candidates
    WINDOW w AS (ORDER BY fee_usd / reserves_usd DESC, pool, low_tick ROWS UNBOUNDED PRECEDING)
),
chosen AS (SELECT min(level) AS level FROM running)
SELECT pool, low_tick, top_tick, fee_usd, reserves_usd,
       chosen.level * weight - reserves_usd AS deposit_usd,
       fee_usd * (chosen.level * weight - reserves_usd) / (chosen.level * weight) AS earned_usd
FROM candidates, chosen
WHERE chosen.level * weight > reserves_usd
