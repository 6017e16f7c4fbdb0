-- Stock against sales, per city and for the country.
SELECT
    city,
    count(*) FILTER (sold_date IS NULL) AS active_listings,
    count(*) FILTER (strftime(sold_date, '%Y-%m') = '2024-09') AS sold_last_month,
    active_listings / nullif(sold_last_month, 0) AS months_of_inventory,
    sold_last_month / nullif(active_listings, 0) AS absorption_rate,
    CASE WHEN months_of_inventory < 2 THEN 'Hot' WHEN months_of_inventory < 6 THEN 'Balanced' ELSE 'Cool' END
        AS market_temperature,
    CASE sign(
        count(*) FILTER (listed_date::DATE BETWEEN '2024-09-24' AND '2024-09-30')
        - count(*) FILTER (listed_date::DATE BETWEEN '2024-09-17' AND '2024-09-23')
    ) WHEN 1 THEN 'Increasing' WHEN -1 THEN 'Decreasing' ELSE 'Stable' END AS new_listings_trend
FROM (SELECT * REPLACE (lower(city) AS city) FROM listings)
GROUP BY ROLLUP (city)
