-- The price trend and inventory level of each listing's postal area.
WITH homes AS (SELECT *, nullif(regexp_extract(postal_code, '^[0-9]{4}'), '') AS area_code FROM listings),
areas AS (
    SELECT
        area_code,
        avg(price) FILTER (price > 0 AND strftime(listed_date, '%Y-%m') = '2024-08') AS august,
        avg(price) FILTER (price > 0 AND strftime(listed_date, '%Y-%m') = '2024-09') AS september,
        count(*) FILTER (sold_date IS NULL) AS stock,
        count(*) FILTER (strftime(sold_date, '%Y-%m') = '2024-09') AS sales,
        CASE WHEN stock < 2 * sales THEN 'low' WHEN stock < 6 * sales THEN 'normal' ELSE 'high' END AS supply
    FROM homes
    GROUP BY area_code
)
SELECT id, area_code, (september / august - 1) * 100 AS local_price_trend_30d, supply AS local_inventory_level
FROM homes LEFT JOIN areas USING (area_code)
