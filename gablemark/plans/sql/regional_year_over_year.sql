-- Each official price against that of the same period one year earlier.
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
dated AS (
    SELECT *, try_cast(period[:4] AS INT) AS year_no, period[5:] AS part
    FROM official
    WHERE region IS NOT NULL AND regexp_full_match(period, '[1-9][0-9]{3}(JJ|KW|MM)[0-9]{2}')
)
SELECT
    later.region, later.period,
    later.official_price AS avg_sale_price,
    earlier.official_price AS previous_price,
    (avg_sale_price / previous_price - 1) * 100 AS year_over_year_change
FROM dated AS later
LEFT JOIN dated AS earlier
    ON earlier.region = later.region AND earlier.part = later.part AND earlier.year_no = later.year_no - 1
