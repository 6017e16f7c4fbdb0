-- Mean asking prices next to official prices, per region and year.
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
asking AS (
    SELECT
        region_code AS region,
        year(listed_date)::INT AS listed_year,
        count(*) AS listing_count,
        avg(price) AS avg_asking_price
    FROM listings JOIN postal_areas ON area_code = left(postal_code, 4)
    WHERE listed_date IS NOT NULL AND price BETWEEN 50000 AND 5000000
    GROUP BY ALL
)
SELECT asking.*, official_price, avg_asking_price / official_price AS price_vs_market
FROM asking LEFT JOIN official ON official.region = asking.region AND period = listed_year || 'JJ00'
