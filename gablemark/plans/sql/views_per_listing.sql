-- Views and agents per postal code, from the raw JSON.
WITH homes AS (
    SELECT
        postal_code,
        if(json_valid(raw_data), raw_data, NULL)::JSON AS raw,
        try_cast(if(json_type(raw, '$.stats.views') = 'UBIGINT', raw ->> '$.stats.views', NULL) AS INT) AS seen,
        if(json_type(raw, '$.agent.name') = 'VARCHAR', raw ->> '$.agent.name', 'Unknown') AS agent
    FROM listings
    WHERE postal_code IS NOT NULL
)
SELECT
    postal_code,
    count(*) AS listing_count,
    count(seen) AS with_views,
    avg(seen) AS views_per_listing,
    count(DISTINCT agent) AS agent_count
FROM homes
GROUP BY postal_code
