-- Prices of the priced listings for the country, each city and each postal code.
SELECT
    CASE grouping(city, postal_code) WHEN 1 THEN 'city' WHEN 2 THEN 'postal_code' ELSE 'all' END AS scope,
    coalesce(city, postal_code) AS place,
    count(*) AS total_listings,
    ((2 * (sum(price) * 100)::HUGEINT + count(price)) // nullif(2 * count(price), 0) * 0.01)::DECIMAL(12, 2)
        AS avg_price,
    round(nullif(avg(price / nullif(size_m2, 0)), 0)::DECIMAL(28, 8), 2)::DOUBLE AS avg_price_per_m2,
    min(price) AS min_price,
    max(price) AS max_price
FROM (SELECT * REPLACE (lower(city) AS city) FROM listings WHERE price > 0)
GROUP BY GROUPING SETS ((), (city), (postal_code))
HAVING scope <> 'postal_code' OR place <> ''
