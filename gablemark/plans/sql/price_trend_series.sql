-- The mean asking price of every city on each of 30 days.
WITH days AS (
    SELECT
        lower(city) AS city,
        listed_date::DATE AS trend_date,
        count(*) AS homes,
        (2 * (sum(price) * 100)::HUGEINT + count(*)) // (2 * count(*)) AS cents
    FROM listings
    WHERE price > 0 AND strftime(listed_date, '%Y-%m') = '2024-09'
    GROUP BY ALL
),
calendar AS (
    SELECT city, DATE '2024-09-01' + unnest(range(30))::INT AS trend_date
    FROM (SELECT DISTINCT lower(city) AS city FROM listings)
)
SELECT city, trend_date, coalesce(homes, 0) AS listing_count, (cents * 0.01)::DECIMAL(12, 2) AS avg_price
FROM calendar LEFT JOIN days USING (city, trend_date)
