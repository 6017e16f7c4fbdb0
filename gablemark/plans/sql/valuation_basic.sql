-- The basic rule's estimate and band for each complete request.
WITH estimates AS (
    SELECT DISTINCT
        request_id,
        size_m2::DECIMAL(20, 0) * 3500 * if(has_garden, 1.1, 1.0) * if(has_parking, 1.05, 1.0)
            * if(build_year > 2000, 1.15, 1.0) AS estimate
    FROM valuation_requests
    WHERE address IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL AND size_m2 IS NOT NULL
)
SELECT
    request_id,
    estimate::DOUBLE AS predicted_price,
    (estimate * 0.9)::DOUBLE AS confidence_lower,
    (estimate * 1.1)::DOUBLE AS confidence_upper,
    0.95::DOUBLE AS confidence_interval,
    'demo_v1.0' AS model_version,
    ['size_m2', 'has_garden', 'has_parking', 'build_year'] AS features_used
FROM estimates
