-- What each six-hourly run collected, or the size of the fallback set.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key = 'house_prices' AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT collected_at, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT'),
collected AS (
    SELECT
        time_bucket(INTERVAL 6 HOURS, collected_at) AS run_start,
        count(*) AS records,
        count(DISTINCT coalesce(record ->> 'RegioS', 'Unknown')) AS regions,
        count(DISTINCT coalesce(record ->> 'Perioden', 'Unknown')) AS periods
    FROM records
    GROUP BY run_start
)
SELECT
    run_start,
    if(records IS NULL, 'fallback', 'official') AS data_source,
    coalesce(records, 20) AS records_collected,
    coalesce(regions, 5) AS regions_covered,
    coalesce(periods, 4) AS periods_covered
FROM range(TIMESTAMP '2024-10-01', TIMESTAMP '2024-11-12', INTERVAL 6 HOURS) AS runs (run_start)
LEFT JOIN collected USING (run_start)
