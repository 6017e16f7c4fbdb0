-- The staging table.
SELECT
    id AS listing_id, source, source_id, address, postal_code, city, province, latitude, longitude, property_type,
    listing_type, price, size_m2, rooms, bedrooms, bathrooms, build_year, energy_label, listed_date, scraped_at,
    raw_data,
    price / size_m2 AS price_per_m2,
    2024 - build_year::BIGINT AS property_age,
    CASE
        WHEN price < 200000 THEN 'budget'
        WHEN price < 400000 THEN 'mid-range'
        WHEN price < 750000 THEN 'premium'
        ELSE 'luxury'
    END AS price_category,
    CASE
        WHEN size_m2 < 75 THEN 'small'
        WHEN size_m2 < 120 THEN 'medium'
        WHEN size_m2 < 200 THEN 'large'
        ELSE 'extra-large'
    END AS size_category
FROM listings
WHERE price > 0 AND size_m2 > 0
