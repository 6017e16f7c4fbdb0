-- The daily and the weekly mart, built whole from the listings after both loads.
WITH changes AS (
    SELECT
        source, source_id,
        first({'postal_code': postal_code, 'city': city, 'property_type': property_type, 'size_m2': size_m2}
            ORDER BY landed_at >= '2024-11-11 18:00', record_id) AS inserted,
        last({'price': stored_price, 'scraped_at': scraped_at}
            ORDER BY landed_at >= '2024-11-11 18:00', record_id) AS updated
    FROM (SELECT *, try_cast(price::VARCHAR AS DECIMAL(12, 2)) AS stored_price FROM scraped_records)
    WHERE source_id IS NOT NULL AND address IS NOT NULL AND city IS NOT NULL AND scraped_at IS NOT NULL
        AND (price IS NULL OR stored_price IS NOT NULL)
    GROUP BY ALL
),
homes AS (
    SELECT
        unnest(if(id IS NULL, inserted,
            {'postal_code': postal_code, 'city': city, 'property_type': property_type, 'size_m2': size_m2})),
        unnest(coalesce(updated, {'price': price, 'scraped_at': scraped_at}))
    FROM listings FULL JOIN changes USING (source, source_id)
)
SELECT
    'daily' AS mart, scraped_at::DATE AS period_start, postal_code, city, property_type,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    median(price::DOUBLE) AS median_price,
    avg(price / size_m2) AS avg_price_per_m2,
    avg(size_m2) AS avg_size_m2
FROM homes
WHERE price > 0 AND size_m2 > 0
GROUP BY ALL
UNION ALL BY NAME
SELECT
    'weekly' AS mart, date_trunc('week', scraped_at)::DATE AS period_start, postal_code,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    lag(avg_price) OVER (PARTITION BY postal_code ORDER BY period_start) AS prev_week_price,
    100 * (avg_price / prev_week_price - 1) AS price_change_pct
FROM homes
WHERE price > 0
GROUP BY period_start, postal_code
