-- Each city's stock by price range and by size range.
WITH buckets (dimension, bucket, low, high) AS (
    VALUES
        ('price', '0-300k', 0, 300000), ('price', '300k-500k', 300000, 500000),
        ('price', '500k-750k', 500000, 750000), ('price', '750k+', 750000, NULL),
        ('size', '0-75m²', 0, 75), ('size', '75-120m²', 75, 120),
        ('size', '120-200m²', 120, 200), ('size', '200m²+', 200, NULL)
),
stock AS (
    SELECT lower(city) AS city, unnest(['price', 'size']) AS dimension, unnest([price, size_m2]) AS amount
    FROM listings
    WHERE sold_date IS NULL
),
counts AS (
    SELECT
        city, dimension, bucket,
        count(*) FILTER (amount > 0 AND amount >= low AND (high IS NULL OR amount < high)) AS listing_count,
        count(*) FILTER (amount > 0) AS total
    FROM stock JOIN buckets USING (dimension)
    GROUP BY ALL
)
SELECT * EXCLUDE (total), ((2000 * listing_count + total) // nullif(2 * total, 0) * 0.1)::DECIMAL(4, 1) AS percentage
FROM counts
