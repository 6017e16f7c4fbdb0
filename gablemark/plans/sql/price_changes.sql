-- The messages whose price differs from the one before in event time.
WITH messages AS (
    SELECT DISTINCT * FROM price_updates WHERE property_id IS NOT NULL AND event_time IS NOT NULL AND new_price > 0
),
compared AS (
    SELECT *, lag(new_price) OVER (PARTITION BY property_id ORDER BY event_time, event_id) AS old_price FROM messages
),
changes AS (
    SELECT
        *,
        (old_price * 100)::HUGEINT AS old_cents,
        (new_price * 100)::HUGEINT - old_cents AS step,
        (sign(step) * ((20000 * abs(step) + old_cents) // (2 * old_cents)) * 0.01)::DECIMAL(18, 2) AS change_percent
    FROM compared
    WHERE new_price <> old_price
)
SELECT event_id, property_id, address, old_price, new_price, change_percent, event_time, source FROM changes
