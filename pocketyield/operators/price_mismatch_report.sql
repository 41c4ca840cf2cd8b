-- Mean traded tick per pool and day against the tick that published prices imply.
WITH priced AS (
    SELECT pool, CAST(evt_block_time AS DATE) AS day, tick,
           (ln(token0_price) - ln(token1_price) + (decimals1 - decimals0) * ln(10e0)) / ln(1.0001e0) AS published
    FROM swap_yields WHERE tick IS NOT NULL AND token0_price > 0 AND token1_price > 0
)
SELECT pool, day, count(*) AS swaps, avg(tick) AS traded_tick, min(published) AS published_tick,
       pow(1.0001e0, avg(tick) - min(published)) AS price_ratio
FROM priced
GROUP BY pool, day
