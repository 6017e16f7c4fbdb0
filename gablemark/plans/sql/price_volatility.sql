-- The swings of each city's monthly median price per square metre.
WITH levels AS (
    SELECT lower(city) AS city, date_trunc('month', listed_date) AS starts, median(price / size_m2) AS rate
    FROM listings
    WHERE listed_date IS NOT NULL AND price BETWEEN 50000 AND 5000000 AND size_m2 BETWEEN 20 AND 1000
    GROUP BY ALL
),
changes AS (
    SELECT later.city, (later.rate / earlier.rate - 1) * 100 AS change
    FROM levels AS later
    LEFT JOIN levels AS earlier ON earlier.city = later.city AND earlier.starts = later.starts - INTERVAL 1 MONTH
)
SELECT
    city,
    count(*) AS month_count,
    count(change) AS change_count,
    stddev_samp(change) AS volatility,
    min(change) AS worst_change
FROM changes
GROUP BY city
