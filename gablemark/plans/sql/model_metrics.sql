-- The errors of each logged model version.
SELECT
    model_name, model_version,
    count(*) AS prediction_count,
    1 - avg((predicted_price - price) ** 2) / nullif(var_pop(price), 0) AS r2_score,
    avg(abs(predicted_price - price)) AS mae,
    sqrt(avg((predicted_price - price) ** 2)) AS rmse,
    100 * avg(abs(predicted_price - price) / price) AS mape,
    avg((price BETWEEN confidence_lower AND confidence_upper)::INT)
        FILTER (confidence_lower IS NOT NULL AND confidence_upper IS NOT NULL) AS interval_coverage
FROM predictions JOIN listings ON listings.id = property_id
WHERE price BETWEEN 50000 AND 5000000
GROUP BY ALL
