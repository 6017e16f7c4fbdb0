-- The last price message at or before each prediction.
WITH messages AS (
    SELECT DISTINCT * FROM price_updates WHERE property_id IS NOT NULL AND event_time IS NOT NULL AND new_price > 0
)
SELECT id, p.property_id, predicted_price, event_id, new_price AS asking_price, predicted_price - new_price AS price_gap
FROM predictions AS p LEFT JOIN messages AS m ON m.property_id = p.property_id AND event_time <= prediction_date
QUALIFY row_number() OVER (PARTITION BY id ORDER BY event_time DESC, event_id DESC) = 1
