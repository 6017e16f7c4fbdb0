-- Rolling price trends, by joining each listing day with all listings of its postal code.
WITH homes AS (
    SELECT postal_code, listed_date::DATE AS listed, price
    FROM listings
    WHERE price > 0 AND postal_code IS NOT NULL AND listed_date IS NOT NULL
),
pairs AS (
    SELECT postal_code, metric_date, metric_date - listed AS age, price
    FROM (SELECT DISTINCT postal_code, listed AS metric_date FROM homes) JOIN homes USING (postal_code)
    WHERE listed <= metric_date
)
SELECT
    postal_code, metric_date,
    count(*) FILTER (age = 0) AS listing_count,
    avg(price) FILTER (age < 30) AS avg_price_30d,
    (avg(price) FILTER (age < 30) / avg(price) FILTER (age BETWEEN 30 AND 59) - 1) * 100 AS price_trend_30d,
    (avg(price) FILTER (age < 90) / avg(price) FILTER (age BETWEEN 90 AND 179) - 1) * 100 AS price_trend_90d
FROM pairs
GROUP BY ALL
