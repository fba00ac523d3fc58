-- The items of readable orders, typed but not repaired.
-- uses: written_items, payload_numbers
SELECT
    order_id, original_timestamp, item_no,
    (SELECT as_id FROM payload_numbers WHERE written = item.product_id) AS product_id,
    (SELECT as_id FROM payload_numbers WHERE written = item.item_id) AS item_id,
    brand, item_brand, name, item_name, category,
    (SELECT as_double FROM payload_numbers WHERE written = item.price) AS price,
    (SELECT as_double FROM payload_numbers WHERE written = item.item_price) AS item_price,
    (SELECT as_double FROM payload_numbers WHERE written = item.quantity) AS quantity,
    (SELECT as_double FROM payload_numbers WHERE written = item.item_quantity) AS item_quantity
FROM written_items AS item
