-- The estimate and band with the city factor, in cents.
WITH estimates AS (
    SELECT DISTINCT
        request_id,
        size_m2::DECIMAL(20, 0) * 3500 * if(has_garden, 1.1, 1.0) * if(has_parking, 1.05, 1.0)
            * if(build_year > 2000, 1.15, 1.0)
            * CASE lower(city) WHEN 'amsterdam' THEN 1.3 WHEN 'rotterdam' THEN 1.1 WHEN 'utrecht' THEN 1.2 ELSE 1.0 END
            AS estimate
    FROM valuation_requests
    WHERE address IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL AND size_m2 IS NOT NULL
)
SELECT
    request_id,
    estimate::DECIMAL(18, 2) AS predicted_price,
    (estimate * 0.9)::DECIMAL(18, 2) AS confidence_lower,
    (estimate * 1.1)::DECIMAL(18, 2) AS confidence_upper,
    'v1.0' AS model_version
FROM estimates
