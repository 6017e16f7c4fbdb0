-- One version of the feature store.
WITH ordered AS (
    SELECT *, row_number() OVER (ORDER BY scraped_at, id) AS place FROM listings WHERE price > 0 AND size_m2 > 0
),
appearances AS (
    SELECT
        *,
        if(postal_code IS NULL, NULL, min(place) OVER (PARTITION BY postal_code)) AS postal_first,
        min(place) OVER (PARTITION BY city) AS city_first
    FROM ordered
)
SELECT
    id AS property_id,
    if(postal_code IS NULL, NULL, dense_rank() OVER (ORDER BY postal_first NULLS LAST) - 1) AS postal_code_encoded,
    dense_rank() OVER (ORDER BY city_first) - 1 AS city_encoded,
    price / size_m2 AS price_per_m2,
    2024 - build_year::BIGINT AS property_age,
    CASE
        WHEN size_m2 < 75 THEN 'small'
        WHEN size_m2 < 120 THEN 'medium'
        WHEN size_m2 < 200 THEN 'large'
        ELSE 'extra-large'
    END AS size_category,
    rooms / size_m2 AS rooms_per_m2,
    price >= 750000 AS is_luxury,
    coalesce(property_age <= 5, false) AS is_new_construction,
    coalesce(has_garden AND has_parking, false) AS has_premium_features,
    '1.0' AS feature_version,
    TIMESTAMP '2024-10-01' AS created_at
FROM appearances
