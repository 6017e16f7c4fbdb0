-- The lines of the three published reports.
WITH priced AS (SELECT * REPLACE (lower(city) AS city) FROM listings WHERE price > 0),
lines (report, city, label, price) AS (
    SELECT 'daily_summary', city, coalesce(property_type, 'unknown'), price
    FROM priced
    WHERE scraped_at::DATE = '2024-09-30'
    UNION ALL
    SELECT 'price_trends', city, strftime(listed_date, '%Y-%m-%d'), price
    FROM priced
    WHERE strftime(listed_date, '%Y-%m') = '2024-09'
    UNION ALL
    SELECT
        'inventory',
        city,
        CASE
            WHEN price < 300000 THEN '0-300k'
            WHEN price < 500000 THEN '300k-500k'
            WHEN price < 750000 THEN '500k-750k'
            ELSE '750k+'
        END,
        price
    FROM priced
    WHERE sold_date IS NULL
)
SELECT report, city, label, count(*) AS listing_count, avg(price) AS avg_price FROM lines GROUP BY ALL
