-- What buyers paid against the asking price, per city and quarter.
WITH sales AS (
    SELECT lower(city) AS city, date_trunc('quarter', sale_date)::DATE AS quarter_start, sale_price, price
    FROM listings JOIN sale_deeds ON property_id = id
    WHERE sold_date IS NOT NULL AND listing_type IS DISTINCT FROM 'rent' AND sale_date::DATE >= listed_date::DATE
        AND price BETWEEN 50000 AND 5000000 AND sale_price BETWEEN 50000 AND 5000000
        AND abs(sale_date::DATE - sold_date::DATE) <= 90
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY sale_date, deed_id) = 1
)
SELECT
    city, quarter_start,
    count(*) AS sale_count,
    100 * count(*) FILTER (sale_price > price) / count(*) AS above_asking_pct,
    median(sale_price::DOUBLE / price) AS median_ratio
FROM sales
GROUP BY ALL
