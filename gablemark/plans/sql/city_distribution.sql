-- Count, sources and mean price per city as written, and overall.
SELECT
    city,
    count(*) AS listing_count,
    coalesce(list(DISTINCT source ORDER BY source), []) AS sources,
    avg(price) AS avg_price,
    '€' || format('{:,}', round_even(avg(price), 0)::BIGINT) AS avg_price_text
FROM listings
GROUP BY ROLLUP (city)
