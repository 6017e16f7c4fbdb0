-- The market summary at each month end, with the stock and the asking prices of that day.
WITH dates AS (
    SELECT last_day(month) AS report_date FROM range(DATE '2022-01-01', DATE '2024-10-01', INTERVAL 1 MONTH) AS t(month)
),
quotes AS (
    SELECT report_date, property_id AS id, new_price
    FROM dates JOIN price_updates ON event_time::DATE <= report_date
    WHERE new_price > 0
    QUALIFY row_number() OVER (PARTITION BY report_date, id ORDER BY event_time DESC, event_id DESC) = 1
),
homes AS (
    SELECT
        report_date, unnest([lower(city), NULL]) AS city, size_m2,
        coalesce(new_price, if(price > 0, price, NULL))::DOUBLE AS price,
        sold_date IS NULL OR sold_date::DATE > report_date AS active,
        report_date - listed_date::DATE AS days_listed,
        report_date - sold_date::DATE AS days_sold
    FROM dates JOIN listings ON listed_date::DATE <= report_date LEFT JOIN quotes USING (report_date, id)
    UNION ALL BY NAME FROM dates
)
SELECT
    report_date, city,
    count(*) FILTER (active) AS total_active_listings,
    avg(price) FILTER (active) AS average_price,
    quantile_cont(price, 0.25) FILTER (active) AS q1_price,
    quantile_cont(price, 0.5) FILTER (active) AS median_price,
    quantile_cont(price, 0.75) FILTER (active) AS q3_price,
    avg(price / size_m2) FILTER (active AND size_m2 > 0) AS price_per_m2,
    100 * (avg(price) FILTER (days_listed < 30) / avg(price) FILTER (days_listed BETWEEN 30 AND 59) - 1)
        AS price_trend_30d,
    100 * (avg(price) FILTER (days_listed < 30) / avg(price) FILTER (days_listed BETWEEN 365 AND 394) - 1)
        AS year_over_year_change,
    count(*) FILTER (days_sold BETWEEN 0 AND 29) AS sold_last_month,
    total_active_listings / nullif(sold_last_month, 0) AS months_of_inventory,
    sold_last_month / nullif(total_active_listings, 0) AS absorption_rate,
    CASE WHEN months_of_inventory < 2 THEN 'Hot' WHEN months_of_inventory < 6 THEN 'Balanced' ELSE 'Cool' END
        AS market_temperature
FROM homes
GROUP BY report_date, city
