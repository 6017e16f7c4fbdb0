-- The advert keys that more than one listing or record holds.
SELECT
    source, source_id,
    count(id) AS stored_rows,
    count(record_id) AS batch_rows,
    count(record_id) - count(DISTINCT record_id) AS redelivered_rows,
    count(DISTINCT address) AS address_count
FROM (FROM listings UNION ALL BY NAME FROM scraped_records)
WHERE source_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 1
