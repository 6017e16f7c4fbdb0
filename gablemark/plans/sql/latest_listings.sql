-- The ten most recently scraped listings.
SELECT
    id,
    (row_number() OVER (ORDER BY scraped_at DESC, id))::INT AS row_no,
    address, postal_code, city,
    nullif(price, 0)::DOUBLE AS price,
    size_m2, rooms, property_type
FROM listings
QUALIFY row_no <= 10
