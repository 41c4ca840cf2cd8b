-- The hand-kept pool list as distinct canonical addresses.
SELECT DISTINCT lower(trim(pool_address)) AS pool FROM tracked_pools WHERE pool_address IS NOT NULL
