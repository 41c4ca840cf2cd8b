-- Pools with canonical addresses and both tokens' symbols and decimals.
SELECT
    lower(trim(p.pool)) AS pool, lower(trim(p.token0)) AS token0, lower(trim(p.token1)) AS token1,
    p.fee, p.tickSpacing,
    t0.symbol AS symbol0, t0.decimals AS decimals0, t1.symbol AS symbol1, t1.decimals AS decimals1,
    t0.symbol || '_' || t1.symbol AS pair
FROM pool_created p
LEFT JOIN erc20_tokens t0 ON lower(trim(p.token0)) = lower(trim(t0.contract_address))
LEFT JOIN erc20_tokens t1 ON lower(trim(p.token1)) = lower(trim(t1.contract_address))
