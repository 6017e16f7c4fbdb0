-- Each alert with the users who subscribe to its city.
WITH messages AS (
    SELECT DISTINCT * FROM price_updates WHERE property_id IS NOT NULL AND event_time IS NOT NULL AND new_price > 0
),
accepted AS (
    SELECT * FROM messages QUALIFY event_time = max(event_time) OVER (PARTITION BY property_id ORDER BY event_id)
),
compared AS (
    SELECT *, lag(new_price) OVER (PARTITION BY property_id ORDER BY event_id) AS old_price FROM accepted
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
SELECT event_id, user_id, min(search_id) AS search_id, property_id, l.city, new_price, change_percent
FROM changes
JOIN listings AS l ON id = property_id
JOIN saved_searches AS s ON lower(l.city) LIKE '%' || lower(s.city) || '%'
WHERE abs(change_percent) >= 5 AND wants_alerts AND s.city <> ''
GROUP BY ALL
