-- The daily mart of records, in which only the refreshed days have their late records.
SELECT
    scraped_at::DATE AS stat_date, postal_code, property_type,
    count(*) AS listing_count,
    avg(price) FILTER (isfinite(price)) AS avg_price,
    avg(price / nullif(size_m2, 0)) FILTER (isfinite(price)) AS avg_price_per_m2,
    refreshed
FROM (SELECT DISTINCT *, scraped_at::DATE IN ('2024-11-09', '2024-11-10') AS refreshed FROM scraped_records)
WHERE scraped_at IS NOT NULL AND landed_at < if(refreshed, TIMESTAMP '2024-11-12', TIMESTAMP '2024-11-09 12:00:00')
GROUP BY ALL
