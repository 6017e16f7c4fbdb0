-- The share and mean price of each property type in a city's priced stock.
SELECT *, 100 * listing_count / sum(listing_count) OVER (PARTITION BY city) AS market_share
FROM (
    SELECT lower(city), coalesce(property_type, 'unknown'), count(*), avg(price)
    FROM listings
    WHERE sold_date IS NULL AND price > 0
    GROUP BY ALL
) AS stock (city, property_type, listing_count, avg_price)
