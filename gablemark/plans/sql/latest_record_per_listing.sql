-- The last record of each advert.
SELECT
    source, source_id, record_id, address, city, price, size_m2, scraped_at,
    count(*) OVER (PARTITION BY source, source_id) AS record_count
FROM (SELECT DISTINCT * FROM scraped_records WHERE source_id IS NOT NULL)
QUALIFY record_id = max(record_id) OVER (PARTITION BY source, source_id)
