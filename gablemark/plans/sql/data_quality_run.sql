-- The six quality checks of the listings.
WITH recent AS (SELECT * FROM listings WHERE scraped_at >= TIMESTAMP '2024-09-30 18:00:00'),
checks (check_name, metric_value) AS (
    SELECT 'total', count(*) FROM recent
    UNION ALL SELECT 'with_price', count(price) FROM recent
    UNION ALL SELECT 'with_size', count(size_m2) FROM recent
    UNION ALL SELECT 'with_postal', count(postal_code) FROM recent
    UNION ALL SELECT 'outlier_count', count(*) FROM recent
        WHERE price < 50000 OR price > 5000000 OR size_m2 < 20 OR size_m2 > 1000
    UNION ALL SELECT 'duplicate_count', count(*) FROM (SELECT 1 FROM listings GROUP BY source_id HAVING count(*) > 1)
)
SELECT
    check_name,
    'listings' AS table_name,
    metric_value,
    if(check_name = 'duplicate_count', 100::BIGINT, NULL) AS threshold_value,
    coalesce(metric_value <= threshold_value, true) AS check_result,
    TIMESTAMP '2024-10-01' AS checked_at
FROM checks
