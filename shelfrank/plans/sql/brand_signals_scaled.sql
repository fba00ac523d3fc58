-- Scaled all-time brand signals and amounts.
-- uses: joined_signals, scaled_signals
SELECT
    entity AS brand,
    scaled.clicks,
    scaled.wishlist AS adds_to_cart_from_wishlist,
    scaled.cart AS no_of_adds_to_cart,
    scaled.line_count AS no_of_unique_purchases,
    scaled.units AS no_of_purchases,
    (purchase_price - min(purchase_price) OVER ())
        / nullif(max(purchase_price) OVER () - min(purchase_price) OVER (), 0) AS purchase_price,
    (wishlist_price - min(wishlist_price) OVER ())
        / nullif(max(wishlist_price) OVER () - min(wishlist_price) OVER (), 0) AS wishlist_price,
    (cart_price - min(cart_price) OVER ())
        / nullif(max(cart_price) OVER () - min(cart_price) OVER (), 0) AS cart_price,
    (cart_quantity - min(cart_quantity) OVER ())
        / nullif(max(cart_quantity) OVER () - min(cart_quantity) OVER (), 0) AS cart_quantity
FROM joined_signals
JOIN scaled_signals AS scaled USING (mode, grain, entity)
WHERE mode = 'all_time' AND grain = 'brand'
