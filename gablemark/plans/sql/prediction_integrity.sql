-- Each prediction with the listing that it points to, if any.
SELECT
    predictions.id, property_id, model_name, model_version,
    CASE WHEN property_id IS NULL THEN 'unlinked' WHEN listings.id IS NULL THEN 'orphan' ELSE 'linked' END
        AS link_state,
    city, postal_code, price
FROM predictions LEFT JOIN listings ON property_id = listings.id
