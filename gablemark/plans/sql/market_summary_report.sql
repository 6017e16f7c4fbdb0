-- The price figures of the market summary, per city and for the country.
WITH homes AS (
    SELECT
        lower(city) AS city, sold_date, size_m2,
        strftime(listed_date, '%Y-%m') AS listed,
        if(price > 0, price::DOUBLE, NULL) AS ask,
        if(sold_date IS NULL, ask, NULL) AS active_ask
    FROM listings
)
SELECT
    city,
    count(*) FILTER (sold_date IS NULL) AS total_active_listings,
    avg(active_ask) AS average_price,
    quantile_cont(active_ask, 0.25) AS q1_price,
    quantile_cont(active_ask, 0.5) AS median_price,
    quantile_cont(active_ask, 0.75) AS q3_price,
    avg(active_ask / size_m2) FILTER (size_m2 > 0) AS price_per_m2,
    (avg(ask) FILTER (listed = '2024-09') / avg(ask) FILTER (listed = '2024-08') - 1) * 100 AS price_trend_30d,
    (avg(ask) FILTER (listed = '2024-09') / avg(ask) FILTER (listed = '2023-09') - 1) * 100 AS year_over_year_change
FROM homes
GROUP BY ROLLUP (city)
