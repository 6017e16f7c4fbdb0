-- Every region in four years, with its official price or the default.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key = 'house_prices' AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT response_id, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT'),
official AS (
    SELECT
        trim(record ->> 'RegioS', ' ') AS region,
        record ->> 'Perioden' AS period,
        try_cast((record -> 'GemiddeldeVerkoopprijs_1')::VARCHAR AS DOUBLE) AS official_price
    FROM records
    WHERE official_price > 0
    QUALIFY row_number() OVER (PARTITION BY region, period ORDER BY response_id DESC, record_no DESC) = 1
),
grid AS (
    SELECT DISTINCT region_code AS region, unnest(['2020JJ00', '2021JJ00', '2022JJ00', '2023JJ00']) AS period
    FROM postal_areas
)
SELECT region, period, coalesce(official_price, 300000) AS avg_sale_price, official_price IS NULL AS is_default
FROM grid LEFT JOIN official USING (region, period)
