-- Each city's first and last daily mean asking price of 30 days.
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
ends AS (
    SELECT
        city,
        min(trend_date) AS start_date,
        max(trend_date) AS end_date,
        arg_min(cents, trend_date) AS opening,
        arg_max(cents, trend_date) - opening AS step
    FROM days
    GROUP BY city
)
SELECT
    city, start_date, end_date,
    (opening * 0.01)::DECIMAL(12, 2) AS start_price,
    ((opening + step) * 0.01)::DECIMAL(12, 2) AS end_price,
    (step * 0.01)::DECIMAL(12, 2) AS change_absolute,
    (sign(step) * ((20000 * abs(step) + opening) // (2 * opening)) * 0.01)::DECIMAL(18, 2) AS change_percentage
FROM ends
