-- What a load does with each distinct record, per city and in total.
WITH judged AS (
    SELECT DISTINCT
        record_id, source, source_id, city,
        source_id IS NULL OR address IS NULL OR city IS NULL OR scraped_at IS NULL
            OR (price IS NOT NULL AND try_cast(price::VARCHAR AS DECIMAL(12, 2)) IS NULL) AS fails
    FROM scraped_records
),
actions AS (
    SELECT
        judged.city,
        fails,
        id IS NULL AND row_number() OVER (PARTITION BY source, source_id, fails ORDER BY record_id) = 1 AS is_new
    FROM judged LEFT JOIN listings USING (source, source_id)
)
SELECT
    grouping(city) = 1 AS is_total,
    city,
    count(*) FILTER (NOT fails AND is_new) AS inserted,
    count(*) FILTER (NOT fails AND NOT is_new) AS updated,
    count(*) FILTER (fails) AS errors
FROM actions
GROUP BY ROLLUP (city)
