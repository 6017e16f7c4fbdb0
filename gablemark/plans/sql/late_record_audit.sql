-- The records of each load that are not newer than everything loaded before.
WITH loaded AS (
    SELECT DISTINCT record_id, scraped_at, time_bucket(INTERVAL 6 HOURS, landed_at) + INTERVAL 6 HOURS AS load_time
    FROM scraped_records
    WHERE scraped_at IS NOT NULL
),
marked AS (
    SELECT *, max(scraped_at) OVER earlier_loads AS high_water_mark
    FROM loaded
    WINDOW earlier_loads AS (ORDER BY load_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 HOUR PRECEDING)
)
SELECT
    load_time,
    count(*) AS record_count,
    high_water_mark,
    count(*) FILTER (scraped_at <= high_water_mark) AS lost_count,
    min(scraped_at) FILTER (scraped_at <= high_water_mark) AS oldest_lost
FROM marked
GROUP BY load_time, high_water_mark
