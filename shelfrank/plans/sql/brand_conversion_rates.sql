-- Each brand's row counts and their ratios.
-- uses: shop_events
SELECT
    brand,
    count(*) FILTER (feed = 'product_viewed') AS clicks,
    count(*) FILTER (feed = 'wishlist_adds') AS no_of_adds_to_wishlist,
    count(*) FILTER (feed = 'wishlist_to_cart') AS adds_to_cart_from_wishlist,
    count(*) FILTER (feed = 'cart_adds') AS no_of_adds_to_cart,
    count(*) FILTER (feed = 'order_completed') AS no_of_unique_purchases,
    no_of_unique_purchases / nullif(clicks, 0) AS purchases_per_click,
    no_of_unique_purchases / nullif(no_of_adds_to_cart, 0) AS purchases_per_cart_add,
    no_of_unique_purchases / nullif(adds_to_cart_from_wishlist, 0) AS purchases_per_wishlist_move,
    adds_to_cart_from_wishlist / nullif(no_of_adds_to_wishlist, 0) AS moves_per_wishlist_add
FROM shop_events
WHERE brand IS NOT NULL
GROUP BY brand
