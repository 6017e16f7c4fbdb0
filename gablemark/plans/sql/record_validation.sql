-- The verdict on each distinct record.
SELECT DISTINCT record_id, source, source_id, reason IS NULL AS is_valid, reason
FROM (
    SELECT
        *,
        CASE
            WHEN coalesce(source_id, '') = '' THEN 'missing_source_id'
            WHEN coalesce(address, '') = '' THEN 'missing_address'
            WHEN coalesce(city, '') = '' THEN 'missing_city'
            WHEN price <> 0 AND NOT isnan(price) AND (price < 50000 OR price > 5000000) THEN 'price_out_of_range'
        END AS reason
    FROM scraped_records
)
