-- Connected token groups: each token labelled by the least address it can reach.
WITH RECURSIVE nodes AS (
    SELECT lower(trim(contract_address)) AS token FROM erc20_tokens
    UNION SELECT lower(trim(token0)) FROM pool_created
    UNION SELECT lower(trim(token1)) FROM pool_created
),
edges AS (
    SELECT lower(trim(token0)) AS src, lower(trim(token1)) AS dst FROM pool_created
    UNION SELECT lower(trim(token1)), lower(trim(token0)) FROM pool_created
),
reach(token, other) AS (
    SELECT token, token FROM nodes WHERE token IS NOT NULL
    UNION
    SELECT r.token, e.dst FROM reach r JOIN edges e ON e.src = r.other
),
labels AS (SELECT token, min(other) AS component FROM reach GROUP BY token),
sizes AS (SELECT component, count(*) AS tokens FROM labels GROUP BY component),
pool_counts AS (
    SELECT l.component, count(*) AS pools FROM pool_created p JOIN labels l ON lower(trim(p.token0)) = l.token
    GROUP BY l.component
)
SELECT l.token, l.component, s.tokens, coalesce(p.pools, 0) AS pools
FROM labels l JOIN sizes s USING (component) LEFT JOIN pool_counts p USING (component)
