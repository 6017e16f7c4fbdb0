-- The latest and the best version of each logged model.
WITH versions AS (
    SELECT
        model_name, model_version,
        min(prediction_date) AS started,
        avg((predicted_price - price) ** 2) AS mse,
        1 - mse / nullif(var_pop(price), 0) AS r2
    FROM predictions LEFT JOIN listings ON listings.id = property_id AND price BETWEEN 50000 AND 5000000
    GROUP BY model_name, model_version
)
SELECT
    model_name,
    'regression' AS model_type,
    count(*) AS version_count,
    last(model_version ORDER BY started, model_version) FILTER (started IS NOT NULL) AS latest_version,
    max(started) AS latest_since,
    first(model_version ORDER BY mse, model_version) FILTER (mse IS NOT NULL) AS best_version,
    first(r2 ORDER BY mse, model_version) FILTER (mse IS NOT NULL) AS accuracy
FROM versions
GROUP BY model_name
