-- The mean official price per region, and the mean of those means.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key = 'house_prices' AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT response_id, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT')
SELECT
    record ->> 'RegioS' AS region,
    count(*) AS record_count,
    avg(try_cast((record -> 'GemiddeldeVerkoopprijs_1')::VARCHAR AS DOUBLE)) AS region_mean,
    coalesce(avg(region_mean) OVER (), 300000) AS national_baseline
FROM records
WHERE region IS NOT NULL
GROUP BY region
