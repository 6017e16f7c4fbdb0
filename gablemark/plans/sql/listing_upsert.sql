-- The listings after applying the acceptable records in order of arrival.
WITH accepted AS (
    SELECT DISTINCT * REPLACE (try_cast(price::VARCHAR AS DECIMAL(12, 2)) AS price)
    FROM scraped_records AS r
    WHERE source_id IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND scraped_at IS NOT NULL
        AND (r.price IS NULL OR try_cast(r.price::VARCHAR AS DECIMAL(12, 2)) IS NOT NULL)
),
inserted AS (
    SELECT *, left(sha256(concat_ws(':', length(source), source, source_id)), 32)::UUID::VARCHAR AS id
    FROM accepted ANTI JOIN listings USING (source, source_id)
    QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY record_id) = 1
),
latest AS (
    SELECT * FROM accepted QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY record_id DESC) = 1
),
merged AS (
    SELECT
        base.* REPLACE (
            if(latest.record_id IS NULL, base.price, latest.price) AS price,
            coalesce(latest.scraped_at, base.scraped_at) AS scraped_at,
            if(latest.record_id IS NULL, base.updated_at, TIMESTAMP '2024-11-12') AS updated_at
        ),
        CASE
            WHEN base.record_id IS NOT NULL THEN 'inserted'
            WHEN latest.record_id IS NOT NULL THEN 'updated'
            ELSE 'unchanged'
        END AS outcome
    FROM (FROM listings UNION ALL BY NAME FROM inserted) AS base LEFT JOIN latest USING (source, source_id)
)
SELECT
    source, source_id, id, url, address, postal_code, city, price, size_m2, rooms, property_type, listing_type,
    scraped_at, updated_at, outcome
FROM merged
