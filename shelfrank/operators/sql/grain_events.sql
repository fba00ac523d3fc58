-- Every event under each of its product, brand and category.
-- uses: shop_events
SELECT *
FROM (
    SELECT 'product' AS grain, CAST(product_id AS VARCHAR) AS entity, * FROM shop_events
    UNION ALL SELECT 'brand', brand, * FROM shop_events
    UNION ALL SELECT 'category', category, * FROM shop_events
)
WHERE entity IS NOT NULL
