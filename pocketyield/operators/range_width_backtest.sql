-- Fee a one-dollar position around each day's opening tick would have earned,
-- per pool, day and width (buckets on each side of the opening bucket).
WITH s AS (
    SELECT *, CAST(evt_block_time AS DATE) AS day,
           CAST(epoch_us(evt_block_time) // 1000000 AS HUGEINT) * 10000000000000000000 + evt_index AS place
    FROM swap_yields
),
opens AS (
    SELECT pool, day, tickSpacing, decimals0, decimals1, token0_price, token1_price,
           arg_min(tick, place) AS open_tick, min(place) AS opened
    FROM s WHERE tick IS NOT NULL
    GROUP BY pool, day, tickSpacing, decimals0, decimals1, token0_price, token1_price
),
widths AS (SELECT *, unnest([0, 1, 2, 5, 10]) AS width FROM opens),
placed AS (
    SELECT *, CAST(floor(open_tick / tickSpacing) * tickSpacing AS INTEGER) AS open_low FROM widths
),
ranged AS (
    SELECT *, open_low - width * tickSpacing AS lo, open_low + (width + 1) * tickSpacing AS hi FROM placed
),
valued AS (
    SELECT *,
           (sqrt(pow(1.0001e0, hi)) - sqrt(pow(1.0001e0, open_tick)))
             / (sqrt(pow(1.0001e0, hi)) * sqrt(pow(1.0001e0, open_tick))) / pow(10e0, decimals0) * token0_price
         + (sqrt(pow(1.0001e0, open_tick)) - sqrt(pow(1.0001e0, lo))) / pow(10e0, decimals1) * token1_price AS value
    FROM ranged
)
SELECT v.pool, v.day, CAST(v.width AS INTEGER) AS width, v.lo AS low_tick, v.hi AS top_tick,
       count(*) FILTER (WHERE s.place > v.opened AND s.tick >= v.lo AND s.tick < v.hi) AS swaps_in_range,
       coalesce(sum(CASE WHEN s.place > v.opened AND s.tick >= v.lo AND s.tick < v.hi AND s.liquidity > 0
                         THEN s.fee_usd / v.value / s.liquidity END), 0e0) AS fee_per_dollar
FROM valued v JOIN s ON s.pool = v.pool AND s.day = v.day
WHERE v.value > 0
GROUP BY v.pool, v.day, v.width, v.lo, v.hi
