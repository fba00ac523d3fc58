-- The category under which each product was viewed most.
SELECT DISTINCT ON (f0_) f0_ AS product_id, coalesce(category, 'not set') AS category
FROM (SELECT f0_, category, count(category) AS view_count FROM product_viewed GROUP BY ALL) AS viewed
ORDER BY f0_, view_count DESC, viewed.category
