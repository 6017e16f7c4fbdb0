-- The listings scraped in the six hours before each of four runs.
SELECT
    check_time,
    'listings_count' AS metric_name,
    (
        SELECT count(*) FROM listings WHERE scraped_at >= check_time - INTERVAL 6 HOURS AND scraped_at < check_time
    ) AS metric_value
FROM generate_series(TIMESTAMP '2024-09-30 06:00:00', TIMESTAMP '2024-10-01', INTERVAL 6 HOURS) AS runs (check_time)
