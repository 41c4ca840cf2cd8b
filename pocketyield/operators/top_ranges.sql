-- The {k} best ranges (view range_yields) per pool, ties to the lower low_tick.
SELECT * FROM (
    SELECT *, CAST(row_number() OVER (PARTITION BY pool ORDER BY yield_per_dollar DESC, low_tick) AS INTEGER) AS rank
    FROM range_yields
) WHERE rank <= {k}
