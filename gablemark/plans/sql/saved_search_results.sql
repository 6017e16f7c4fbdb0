-- The page of every saved search, by testing each listing against each search.
SELECT
    search_id, id,
    row_number() OVER (PARTITION BY search_id ORDER BY scraped_at DESC, id) AS row_no,
    price, scraped_at
FROM saved_searches AS s
JOIN listings AS l ON lower(l.city) LIKE concat('%', lower(s.city), '%')
WHERE price > 0 AND size_m2 > 0
    AND (coalesce(min_price, 0) = 0 OR isnan(min_price) OR price >= min_price)
    AND (coalesce(max_price, 0) = 0 OR isnan(max_price) OR price <= max_price)
    AND (coalesce(min_size, 0) = 0 OR size_m2 >= min_size)
    AND (coalesce(max_size, 0) = 0 OR size_m2 <= max_size)
    AND (coalesce(s.property_type, '') = '' OR l.property_type = s.property_type)
QUALIFY row_no - greatest(page_offset, 0) BETWEEN 1 AND coalesce(page_limit, 100)
