-- The median asking price over the income per head, per neighborhood.
WITH answers AS (
    SELECT *, regexp_replace(payload, ':\s*NaN\s*([,}])', ':null\1', 'g') AS document
    FROM stat_responses
    WHERE dataset_key = 'demographics' AND endpoint = 'TypedDataSet' AND status = 200
),
entries AS (
    SELECT response_id, unnest(items) AS record, generate_subscripts(items, 1) AS record_no
    FROM (SELECT *, if(json_valid(document), document, NULL)::JSON -> '$.value[*]' AS items FROM answers)
),
records AS (SELECT * FROM entries WHERE json_type(record) = 'OBJECT'),
incomes AS (
    SELECT
        trim(record ->> 'WijkenEnBuurten', ' ') AS neighborhood_code,
        1000 * try_cast((record -> 'GemiddeldInkomenPerInwoner_66')::VARCHAR AS DOUBLE) AS income
    FROM records
    WHERE income > 0
    QUALIFY row_number() OVER (PARTITION BY neighborhood_code ORDER BY response_id DESC, record_no DESC) = 1
)
SELECT
    neighborhood_code,
    count(*) AS listing_count,
    median(price::DOUBLE) AS median_price,
    income AS neighborhood_avg_income,
    median_price / income AS price_to_income_ratio
FROM listings JOIN postal_areas ON area_code = left(postal_code, 4) LEFT JOIN incomes USING (neighborhood_code)
WHERE price > 0 AND neighborhood_code IS NOT NULL
GROUP BY neighborhood_code, income
