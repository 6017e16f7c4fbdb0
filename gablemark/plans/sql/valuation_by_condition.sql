-- The base price adjusted for condition and light.
SELECT DISTINCT
    request_id,
    size_m2::DOUBLE * 3500 AS base_price,
    CASE lower(room_condition) WHEN 'excellent' THEN 1.15 WHEN 'good' THEN 1.05 WHEN 'fair' THEN 0.95 ELSE 1 END::DOUBLE
        AS condition_multiplier,
    if(natural_light_score BETWEEN 0 AND 1, 0.1 * natural_light_score, 0) AS light_boost,
    base_price * condition_multiplier * (1 + light_boost) AS predicted_price
FROM valuation_requests
WHERE address IS NOT NULL AND postal_code IS NOT NULL AND city IS NOT NULL AND size_m2 IS NOT NULL
