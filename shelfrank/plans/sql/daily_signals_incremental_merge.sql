-- Daily product signals, computed from all rows at once.
-- uses: shop_events
SELECT
    product_id, event_date,
    count(*) FILTER (feed = 'product_viewed') AS clicks,
    count(*) FILTER (feed = 'wishlist_adds') AS no_of_adds_to_wishlist,
    count(*) FILTER (feed = 'wishlist_to_cart') AS adds_to_cart_from_wishlist,
    count(*) FILTER (feed = 'cart_adds') AS no_of_adds_to_cart,
    count(*) FILTER (feed = 'order_completed') AS no_of_unique_purchases,
    coalesce(sum(quantity) FILTER (feed = 'order_completed'), 0) AS no_of_purchases
FROM shop_events
WHERE product_id IS NOT NULL AND event_date IS NOT NULL
GROUP BY product_id, event_date
