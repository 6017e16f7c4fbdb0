-- The neighborhood, its income and the distance to the centre, per listing.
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
    id, neighborhood,
    CASE WHEN isfinite(center_latitude) AND isfinite(center_longitude) THEN
        2 * 6371 * asin(sqrt(
            sin(radians(center_latitude - latitude) / 2) ** 2
            + cos(radians(latitude)) * cos(radians(center_latitude))
                * sin(radians(center_longitude - longitude) / 2) ** 2
        ))
    END AS distance_to_center_km,
    income AS neighborhood_avg_income
FROM listings LEFT JOIN postal_areas ON area_code = left(postal_code, 4) LEFT JOIN incomes USING (neighborhood_code)
