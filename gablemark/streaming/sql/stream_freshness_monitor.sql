-- The delay of all deliveries, per source and six hours.
SELECT
    time_bucket(INTERVAL 6 HOURS, landed_at) AS period_start,
    source,
    count(*) AS deliveries,
    count(*) FILTER (delay > 6) AS stale_deliveries,
    avg(delay) AS avg_delay_hours,
    max(delay) AS max_delay_hours
FROM (SELECT *, date_sub('second', scraped_at, landed_at) / 3600 AS delay FROM scraped_records)
GROUP BY ALL
