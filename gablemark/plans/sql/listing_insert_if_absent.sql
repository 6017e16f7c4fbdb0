-- The first acceptable record of each advert that the listings lack.
SELECT
    source, source_id, record_id, address, postal_code, city, property_type,
    cents AS price,
    'EUR' AS price_currency,
    size_m2, rooms,
    coalesce(scraped_at, TIMESTAMP '2024-11-12') AS scraped_at
FROM (SELECT *, try_cast(price::VARCHAR AS DECIMAL(12, 2)) AS cents FROM scraped_records) AS r
ANTI JOIN listings USING (source, source_id)
WHERE source_id IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND (r.price IS NULL OR cents IS NOT NULL)
QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY record_id) = 1
