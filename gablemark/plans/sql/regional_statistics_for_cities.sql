-- The latest official figures of the four large cities.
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
    city,
    region_code AS region,
    record ->> 'Perioden' AS period,
    try_cast((record -> 'GemiddeldeVerkoopprijs_1')::VARCHAR AS DOUBLE) AS avg_sale_price,
    if(json_type(record -> 'AantalVerkopen_2') LIKE '%INT', record ->> 'AantalVerkopen_2', NULL)::BIGINT
        AS transaction_count,
    collected_at
FROM records JOIN postal_areas ON region_code = trim(record ->> 'RegioS', ' ')
WHERE city IN ('Amsterdam', 'Rotterdam', 'Utrecht', 'Den Haag') AND period IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY city, region, period ORDER BY response_id DESC, record_no DESC) = 1
