-- The rows of each week before and after dropping the weeks that ended two years ago.
SELECT
    date_trunc('week', scraped_at)::DATE AS week_start,
    count(*) AS rows_before,
    if(week_start + 7 <= DATE '2022-10-01', 0, count(*)) AS rows_after,
    rows_after = 0 AS dropped
FROM listings
GROUP BY week_start
