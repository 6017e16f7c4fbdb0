-- Each property's runs of equal prices.
WITH messages AS (
    SELECT DISTINCT * FROM price_updates WHERE property_id IS NOT NULL AND event_time IS NOT NULL AND new_price > 0
),
moments AS (SELECT * FROM messages QUALIFY event_id = max(event_id) OVER (PARTITION BY property_id, event_time)),
run_starts AS (
    SELECT *
    FROM moments
    QUALIFY new_price IS DISTINCT FROM lag(new_price) OVER (PARTITION BY property_id ORDER BY event_time)
)
SELECT
    property_id,
    (row_number() OVER history)::INT AS version_no,
    new_price AS price,
    event_time AS valid_from,
    lead(event_time) OVER history AS valid_to,
    valid_to IS NULL AS is_current
FROM run_starts
WINDOW history AS (PARTITION BY property_id ORDER BY event_time)
