-- The distinct valid messages.
SELECT DISTINCT event_id, property_id, address, new_price, event_time, source, event_time::DATE AS event_date
FROM price_updates
WHERE property_id IS NOT NULL AND event_time IS NOT NULL AND new_price > 0
