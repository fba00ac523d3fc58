-- The rows of the five feeds under common column names, with parsed times and NaN as null.
-- uses: readable_times
SELECT
    feed, id, product_id, brand, category, name, products, original_timestamp,
    CASE WHEN NOT isnan(price) THEN price END AS price,
    CASE WHEN NOT isnan(quantity) THEN quantity END AS quantity,
    sent.moment AS event_time,
    CAST(sent.moment AS DATE) AS event_date,
    arrived.moment AS arrival_time
FROM (
    SELECT 'product_viewed' AS feed, f0_ AS product_id, * FROM product_viewed
    UNION ALL BY NAME SELECT 'order_completed' AS feed, * FROM order_completed
    UNION ALL BY NAME SELECT 'wishlist_to_cart' AS feed, f0_ AS product_id, * FROM wishlist_to_cart
    UNION ALL BY NAME SELECT 'wishlist_adds' AS feed, * FROM wishlist_adds
    UNION ALL BY NAME SELECT 'cart_adds' AS feed, * FROM cart_adds
) AS stored
LEFT JOIN readable_times AS sent ON sent.time_text = stored.original_timestamp
LEFT JOIN readable_times AS arrived ON arrived.time_text = stored."timestamp"
