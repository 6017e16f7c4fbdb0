-- The daily price mart.
SELECT
    scraped_at::DATE AS stat_date, postal_code, city, property_type,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    median(price::DOUBLE) AS median_price,
    avg(price / size_m2) AS avg_price_per_m2,
    avg(size_m2) AS avg_size_m2
FROM listings
WHERE price > 0 AND size_m2 > 0
GROUP BY ALL
