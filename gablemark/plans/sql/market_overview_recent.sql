-- Prices of the last week's listings for the country, each city and each postal code.
SELECT
    CASE grouping(city, postal_code) WHEN 1 THEN 'city' WHEN 2 THEN 'postal_code' ELSE 'all' END AS scope,
    coalesce(city, postal_code) AS place,
    count(*) AS total_listings,
    nullif(avg(price), 0) AS avg_price,
    nullif(avg(price / nullif(size_m2, 0)), 0) AS avg_price_per_m2,
    nullif(min(price), 0) AS min_price,
    nullif(max(price), 0) AS max_price
FROM listings
WHERE scraped_at >= TIMESTAMP '2024-09-24'
GROUP BY GROUPING SETS ((), (city), (postal_code))
HAVING scope = 'all' OR place <> ''
