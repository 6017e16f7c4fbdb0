-- The house price records, typed and with decoded periods.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key = 'house_prices' AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT response_id, collected_at, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT')
SELECT
    response_id, record_no,
    trim(record ->> 'RegioS', ' ') AS region,
    record ->> 'Perioden' AS period,
    CASE
        WHEN regexp_full_match(period, '[1-9][0-9]{3}JJ00') THEN 'year'
        WHEN regexp_full_match(period, '[1-9][0-9]{3}KW0[1-4]') THEN 'quarter'
        WHEN regexp_full_match(period, '[1-9][0-9]{3}MM(0[1-9]|1[0-2])') THEN 'month'
    END AS granularity,
    CASE granularity
        WHEN 'year' THEN make_date(period[:4]::INT, 1, 1)
        WHEN 'quarter' THEN make_date(period[:4]::INT, period[7:]::INT * 3 - 2, 1)
        WHEN 'month' THEN make_date(period[:4]::INT, period[7:]::INT, 1)
    END AS period_start,
    try_cast((record -> 'GemiddeldeVerkoopprijs_1')::VARCHAR AS DOUBLE) AS avg_sale_price,
    if(json_type(record -> 'AantalVerkopen_2') LIKE '%INT', record ->> 'AantalVerkopen_2', NULL)::BIGINT
        AS transaction_count,
    'official' AS source,
    collected_at
FROM records
