-- The complete records in the common listing schema.
SELECT DISTINCT
    record_id,
    sha256(concat_ws(':', length(source), source, source_id)) AS listing_key,
    source, source_id, address, postal_code, city,
    try_cast(price::VARCHAR AS DECIMAL(12, 2)) AS price,
    'EUR' AS price_currency,
    size_m2, rooms, property_type,
    coalesce(listing_type, 'sale') AS listing_type,
    NULL::INT AS build_year,
    false AS has_garden,
    false AS has_balcony,
    false AS has_parking,
    coalesce(scraped_at, TIMESTAMP '2024-11-12') AS scraped_at
FROM scraped_records
WHERE source_id IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL
