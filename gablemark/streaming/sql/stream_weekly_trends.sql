-- Weekly prices of the distinct records.
SELECT
    date_trunc('week', scraped_at)::DATE AS week_start,
    postal_code,
    count(*) AS new_listings,
    avg(price) AS avg_price,
    lag(avg(price)) OVER (PARTITION BY postal_code ORDER BY week_start) AS prev_week_price,
    (avg_price / prev_week_price - 1) * 100 AS price_change_pct
FROM (SELECT DISTINCT * FROM scraped_records)
WHERE price > 0 AND isfinite(price) AND scraped_at IS NOT NULL
GROUP BY week_start, postal_code
