-- Supply, sales, stock and prices per postal code and day.
WITH homes AS (
    SELECT *, listed_date::DATE AS listed, sold_date::DATE AS sold
    FROM listings
    WHERE postal_code IS NOT NULL AND listed IS NOT NULL AND (sold IS NULL OR sold >= listed)
),
arrivals AS (
    SELECT
        postal_code,
        listed AS metric_date,
        min(city) AS city,
        count(*) AS homes,
        min(price) FILTER (price > 0) AS min_price,
        max(price) FILTER (price > 0) AS max_price,
        median(price::DOUBLE) FILTER (price > 0) AS median_price,
        avg(price / size_m2) FILTER (price > 0 AND size_m2 > 0) AS avg_price_per_m2
    FROM homes
    GROUP BY ALL
),
sales AS (
    SELECT postal_code, sold AS metric_date, min(city) AS city, count(*) AS homes, avg(sold - listed) AS days
    FROM homes
    WHERE sold IS NOT NULL
    GROUP BY ALL
)
SELECT
    postal_code, metric_date,
    least(arrivals.city, sales.city) AS city,
    coalesce(arrivals.homes, 0) AS new_listings_count,
    coalesce(sales.homes, 0) AS sold_count,
    (sum(new_listings_count - sold_count) OVER so_far)::BIGINT AS total_inventory,
    min_price, max_price, median_price, avg_price_per_m2,
    sales.days AS avg_days_on_market
FROM arrivals FULL JOIN sales USING (postal_code, metric_date)
WINDOW so_far AS (PARTITION BY postal_code ORDER BY metric_date)
