-- How the columns of records and listings differ, and the records that break a column's rules.
WITH violations (column_name, nulls, oversized) AS (
    SELECT 'source', count(*) - count(source), count(*) FILTER (length(source) > 50) FROM scraped_records
    UNION ALL
    SELECT 'source_id', count(*) - count(source_id), count(*) FILTER (length(source_id) > 255) FROM scraped_records
    UNION ALL SELECT 'address', count(*) - count(address), 0 FROM scraped_records
    UNION ALL SELECT 'city', count(*) - count(city), count(*) FILTER (length(city) > 100) FROM scraped_records
    UNION ALL SELECT 'scraped_at', count(*) - count(scraped_at), 0 FROM scraped_records
    UNION ALL SELECT 'postal_code', 0, count(*) FILTER (length(postal_code) > 10) FROM scraped_records
    UNION ALL SELECT 'property_type', 0, count(*) FILTER (length(property_type) > 50) FROM scraped_records
    UNION ALL SELECT 'listing_type', 0, count(*) FILTER (length(listing_type) > 20) FROM scraped_records
    UNION ALL SELECT 'price', 0, count(price) - count(try_cast(price::VARCHAR AS DECIMAL(12, 2))) FROM scraped_records
)
SELECT
    column_name,
    CASE
        WHEN delivered.column_type IS NULL THEN 'missing'
        WHEN expected.column_type IS NULL THEN 'extra'
        WHEN expected.column_type <> delivered.column_type THEN 'type_differs'
        ELSE 'same'
    END AS finding,
    coalesce(violations.nulls, 0) AS null_violations,
    coalesce(violations.oversized, 0) AS size_violations
FROM (DESCRIBE listings) AS expected
FULL JOIN (DESCRIBE scraped_records) AS delivered USING (column_name)
LEFT JOIN violations USING (column_name)
