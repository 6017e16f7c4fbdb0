-- The listings that break a rule on price or size.
SELECT
    id, source, price, size_m2,
    if(price < 50000, ['price_low'], []) || if(price > 5000000, ['price_high'], [])
        || if(size_m2 < 20, ['size_low'], []) || if(size_m2 > 1000, ['size_high'], []) AS reasons
FROM listings
WHERE len(reasons) > 0
