-- Completeness and outliers of the distinct records, per source and six hours.
SELECT
    time_bucket(INTERVAL 6 HOURS, landed_at) AS period_start,
    source,
    count(*) AS total,
    count(price) AS with_price,
    count(size_m2) AS with_size,
    count(postal_code) AS with_postal,
    count(*) FILTER (price < 50000 OR price > 5000000 OR size_m2 < 20 OR size_m2 > 1000) AS outlier_count
FROM (SELECT DISTINCT * REPLACE (if(isnan(price), NULL, price) AS price) FROM scraped_records)
GROUP BY ALL
