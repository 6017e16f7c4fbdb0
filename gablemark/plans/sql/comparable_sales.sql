-- The five nearest recent sales of similar homes for each home that is for sale, by comparing all pairs.
WITH homes AS (
    SELECT id, property_type, size_m2::BIGINT AS size_m2, radians(latitude) AS lat, radians(longitude) AS lng
    FROM listings
    WHERE size_m2 > 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude != 0 OR longitude != 0)
),
deeds AS (
    SELECT DISTINCT * FROM sale_deeds
    WHERE sale_price BETWEEN 50000 AND 5000000 AND sale_date::DATE BETWEEN '2023-10-01' AND '2024-09-30'
),
nearest AS (
    SELECT
        home.id, deed_id,
        sale_price / sold.size_m2 AS rate,
        round(2 * 6371000 * asin(sqrt(least(1,
            sin((sold.lat - home.lat) / 2) ^ 2 + cos(home.lat) * cos(sold.lat) * sin((sold.lng - home.lng) / 2) ^ 2
        ))))::INT AS metres,
        row_number() OVER (PARTITION BY home.id ORDER BY metres, sale_date DESC, deed_id) AS place
    FROM homes AS home
    JOIN homes AS sold ON sold.property_type = home.property_type AND sold.id != home.id
    JOIN deeds ON property_id = sold.id
    WHERE abs(sold.size_m2 - home.size_m2) <= home.size_m2 / 4 AND metres <= 1000
    QUALIFY place <= 5
)
SELECT
    id,
    coalesce(list(deed_id ORDER BY place) FILTER (place > 0), []) AS deed_ids,
    coalesce(list(metres ORDER BY place) FILTER (place > 0), []) AS distances_m,
    size_m2 * median(rate) AS estimated_price
FROM listings LEFT JOIN nearest USING (id)
WHERE sold_date IS NULL AND listing_type IS DISTINCT FROM 'rent'
GROUP BY id, size_m2
