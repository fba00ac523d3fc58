-- One row per item of each readable order, with its known keys as they are written.
-- uses: feed_rows, payload_entries
SELECT id AS order_id, original_timestamp, event_time, event_date, items.* EXCLUDE (products)
FROM feed_rows
JOIN (
    SELECT
        products, item_no,
        max(written) FILTER (item_key = 'product_id') AS product_id,
        max(written) FILTER (item_key = 'item_id') AS item_id,
        max(written) FILTER (item_key = 'brand') AS brand,
        max(written) FILTER (item_key = 'item_brand') AS item_brand,
        max(written) FILTER (item_key = 'name') AS name,
        max(written) FILTER (item_key = 'item_name') AS item_name,
        max(written) FILTER (item_key = 'category') AS category,
        max(written) FILTER (item_key = 'price') AS price,
        max(written) FILTER (item_key = 'item_price') AS item_price,
        max(written) FILTER (item_key = 'quantity') AS quantity,
        max(written) FILTER (item_key = 'item_quantity') AS item_quantity
    FROM payload_entries
    GROUP BY products, item_no
) AS items USING (products)
