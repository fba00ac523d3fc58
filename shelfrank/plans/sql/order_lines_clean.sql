-- Repaired order lines, with missing categories taken from the brand.
-- uses: repaired_lines, brand_category_lookup
SELECT
    order_id, item_no, event_time, product_id, brand, name,
    coalesce(repaired_lines.category, brand_category_lookup.category, 'not set') AS category, price, quantity
FROM repaired_lines
LEFT JOIN brand_category_lookup USING (brand)
