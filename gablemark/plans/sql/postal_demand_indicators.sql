-- Stock, pace of sales and affordability per postal code.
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
    postal_code,
    count(*) FILTER (sold_date IS NULL) AS total_inventory,
    count(*) FILTER (sold_date::DATE BETWEEN '2023-10-01' AND '2024-09-30') / 12 AS sales_per_month,
    median(price::DOUBLE) FILTER (sold_date IS NULL AND price BETWEEN 50000 AND 5000000) AS median_price,
    total_inventory / nullif(sales_per_month, 0) AS inventory_months,
    median_price / income AS price_to_income_ratio
FROM listings LEFT JOIN postal_areas ON area_code = left(postal_code, 4) LEFT JOIN incomes USING (neighborhood_code)
WHERE postal_code <> ''
GROUP BY postal_code, income
