-- The basic rule's errors per city.
WITH estimates AS (
    SELECT
        lower(city) AS city,
        price,
        size_m2::DECIMAL(20, 0) * 3500 * if(has_garden, 1.1, 1.0) * if(has_parking, 1.05, 1.0)
            * if(build_year > 2000, 1.15, 1.0) AS estimate
    FROM listings
    WHERE price BETWEEN 50000 AND 5000000 AND size_m2 BETWEEN 20 AND 1000
)
SELECT
    city,
    count(*) AS listing_count,
    avg(abs(estimate - price)) AS mae,
    100 * avg(abs(estimate - price) / price) AS mape,
    count(*) FILTER (price BETWEEN 0.9 * estimate AND 1.1 * estimate) AS within_band
FROM estimates
GROUP BY city
