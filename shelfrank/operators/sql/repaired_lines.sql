-- Order lines after fallbacks, typing and defaults, before missing categories are filled.
-- uses: written_items, payload_numbers
SELECT
    order_id, item_no, event_time, event_date, ids.as_id AS product_id, brand, name, category,
    coalesce(prices.as_double, 0) AS price,
    coalesce(nullif(quantities.as_double, 0), 1) AS quantity
FROM (
    SELECT
        order_id, item_no, event_time, event_date, nullif(category, '0') AS category,
        coalesce(nullif(product_id, '0'), item_id, product_id) AS id_text,
        coalesce(nullif(brand, '0'), item_brand, brand) AS brand,
        coalesce(nullif(name, '0'), item_name, name) AS name,
        coalesce(nullif(price, '0'), item_price, price) AS price_text,
        coalesce(nullif(quantity, '0'), item_quantity, quantity) AS quantity_text
    FROM written_items
)
LEFT JOIN payload_numbers AS ids ON ids.written = id_text
LEFT JOIN payload_numbers AS prices ON prices.written = price_text
LEFT JOIN payload_numbers AS quantities ON quantities.written = quantity_text
