-- The first record of each advert.
SELECT source, source_id, record_id, address, city, price, scraped_at
FROM scraped_records
WHERE source_id <> ''
QUALIFY row_number() OVER (PARTITION BY source, source_id ORDER BY record_id) = 1
