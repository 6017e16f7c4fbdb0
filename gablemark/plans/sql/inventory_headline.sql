-- Stock, the week's new and sold homes, and days on market, by city and property type.
SELECT
    ['city_type', 'city', 'type', 'all'][grouping(city, property_type) + 1] AS scope,
    city, property_type,
    count(*) FILTER (sold IS NULL) AS total_listings,
    count(*) FILTER (listed BETWEEN '2024-09-24' AND '2024-09-30') AS new_this_week,
    count(*) FILTER (sold BETWEEN '2024-09-24' AND '2024-09-30') AS sold_this_week,
    avg(sold - listed) FILTER (sold >= listed) AS avg_days_on_market
FROM (
    SELECT lower(city), coalesce(property_type, 'unknown'), listed_date::DATE, sold_date::DATE FROM listings
) AS homes (city, property_type, listed, sold)
GROUP BY CUBE (city, property_type)
