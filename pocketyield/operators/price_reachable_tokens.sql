-- Fewest pool hops from every token to a priced token (breadth-first search).
WITH RECURSIVE nodes AS (
    SELECT lower(trim(contract_address)) AS token FROM erc20_tokens
    UNION SELECT lower(trim(token0)) FROM pool_created
    UNION SELECT lower(trim(token1)) FROM pool_created
),
edges AS (
    SELECT lower(trim(token0)) AS src, lower(trim(token1)) AS dst FROM pool_created
    UNION SELECT lower(trim(token1)), lower(trim(token0)) FROM pool_created
),
priced AS (SELECT DISTINCT lower(trim(contract_address)) AS token FROM token_prices_daily),
walk(token, hops) AS (
    SELECT token, 0 FROM nodes WHERE token IN (SELECT token FROM priced)
    UNION
    SELECT e.dst, w.hops + 1 FROM walk w JOIN edges e ON e.src = w.token WHERE w.hops < (SELECT count(*) FROM nodes)
)
SELECT n.token, n.token IN (SELECT token FROM priced) AS priced, CAST(min(w.hops) AS INTEGER) AS hops
FROM nodes n LEFT JOIN walk w ON n.token = w.token
WHERE n.token IS NOT NULL
GROUP BY n.token
