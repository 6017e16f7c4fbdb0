-- The summary of the integration run.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key IS NOT NULL AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT dataset_key, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT')
SELECT
    (SELECT count(DISTINCT dataset_key) FROM records) AS stat_datasets,
    (SELECT count(*) FROM records) AS stat_records,
    count(*) AS properties,
    count(*) AS feature_rows,
    (SELECT count(DISTINCT dataset_key) FROM records) + 2 AS tables_created,
    (SELECT count(*) FROM records) + count(*) AS total_records,
    16 AS feature_count,
    count(DISTINCT city) AS city_count,
    avg(price) AS avg_price
FROM listings
