-- Each city's ten neighborhoods with the greatest price growth.
WITH quarters AS (
    SELECT
        a.city, neighborhood,
        count(*) FILTER (quarter(listed_date) = 3) AS recent_count,
        count(*) FILTER (quarter(listed_date) = 2) AS earlier_count,
        (100 * sum(price) FILTER (quarter(listed_date) = 2))::HUGEINT * recent_count AS base,
        (100 * sum(price) FILTER (quarter(listed_date) = 3))::HUGEINT * earlier_count - base AS step
    FROM listings JOIN postal_areas AS a ON area_code = left(postal_code, 4)
    WHERE price > 0 AND year(listed_date) = 2024
    GROUP BY a.city, neighborhood
    HAVING recent_count > 0 AND earlier_count > 0
),
growth AS (
    SELECT *, (sign(step) * ((2000 * abs(step) + base) // (2 * base)) * 0.1)::DECIMAL(18, 1) AS price_growth
    FROM quarters
)
SELECT
    city, neighborhood,
    (row_number() OVER (PARTITION BY city ORDER BY price_growth DESC, neighborhood))::INT AS rank_no,
    price_growth, recent_count, earlier_count
FROM growth
QUALIFY rank_no <= 10
