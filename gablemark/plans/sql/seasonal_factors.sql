-- The mean asking price of each calendar month against the overall mean.
WITH homes AS (SELECT month(listed_date)::INT AS month_no, price FROM listings WHERE price > 0 AND month_no > 0)
SELECT
    month_no,
    count(*) AS listing_count,
    avg(price) AS avg_price,
    avg(price) / (SELECT avg(price) FROM homes) AS seasonal_factor
FROM homes
GROUP BY month_no
