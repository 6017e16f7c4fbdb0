-- Rows 11 to 110 of the search for mid-range apartments.
SELECT
    id,
    row_number() OVER (ORDER BY l.scraped_at DESC, id) AS row_no,
    address, postal_code, city,
    price::DOUBLE AS price,
    size_m2, rooms, property_type,
    replace(strftime(listed_date, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS listed_date,
    replace(strftime(scraped_at, '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '') AS scraped_at
FROM listings AS l
WHERE city ILIKE '%DAM%' AND price BETWEEN 250000 AND 750000 AND size_m2 >= 50 AND property_type = 'apartment'
QUALIFY row_no BETWEEN 11 AND 110
