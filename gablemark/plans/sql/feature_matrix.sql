-- The sixteen model inputs of each listing.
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
regions AS (
    SELECT
        record ->> 'RegioS' AS region,
        avg(try_cast((record -> 'GemiddeldeVerkoopprijs_1')::VARCHAR AS DOUBLE)) AS mean
    FROM records
    GROUP BY region
),
baseline AS (
    SELECT if(count(*) = 0, 350000, coalesce(avg(mean) FILTER (region IS NOT NULL), 300000)) FROM regions
),
ordered AS (SELECT *, row_number() OVER (ORDER BY scraped_at, id) AS place FROM listings),
appearances AS (
    SELECT
        *,
        min(place) OVER (PARTITION BY city) AS city_first,
        min(place) OVER (PARTITION BY property_type) AS type_first
    FROM ordered
),
derived AS (
    SELECT
        *,
        price / nullif(size_m2, 0) AS price_per_m2,
        2024 - coalesce(build_year, 1990)::BIGINT AS property_age,
        rooms / nullif(size_m2, 0) AS rooms_per_m2,
        (FROM baseline) AS market_baseline,
        price / nullif((FROM baseline), 0) AS price_vs_market,
        dense_rank() OVER (ORDER BY city_first) - 1 AS city_encoded,
        dense_rank() OVER (ORDER BY type_first) - 1 AS property_type_encoded,
        has_garden::INT AS has_garden_int,
        has_parking::INT AS has_parking_int,
        2024 AS collection_year,
        10 AS collection_month
    FROM appearances
)
SELECT
    id,
    price::DOUBLE AS label,
    [
        size_m2, rooms, build_year, latitude, longitude, price_per_m2, property_age, rooms_per_m2, market_baseline,
        price_vs_market, city_encoded, property_type_encoded, has_garden_int, has_parking_int, collection_year,
        collection_month
    ]::DOUBLE[] AS features
FROM derived
