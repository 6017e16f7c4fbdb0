-- The answers, records and fields of each collected dataset.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key IS NOT NULL AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT * EXCLUDE (payload, document, items), unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT'),
asked AS (
    SELECT dataset_key, count(*) AS response_count FROM stat_responses WHERE endpoint = 'TypedDataSet' GROUP BY ALL
)
SELECT
    dataset_key,
    response_count,
    response_count - count(DISTINCT response_id) AS skipped_responses,
    count(*) AS record_count,
    len(list_distinct(flatten(list(json_keys(record))))) AS field_count,
    max(collected_at) AS last_collected_at
FROM records JOIN asked USING (dataset_key)
GROUP BY dataset_key, response_count
