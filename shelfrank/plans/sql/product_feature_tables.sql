-- Raw and scaled all-time product signals.
-- uses: joined_signals, scaled_signals
SELECT
    CAST(entity AS BIGINT) AS product_id,
    raw.clicks,
    raw.wishlist AS adds_to_cart_from_wishlist,
    raw.cart AS no_of_adds_to_cart,
    raw.line_count AS no_of_unique_purchases,
    raw.units AS no_of_purchases,
    scaled.clicks AS scaled_clicks,
    scaled.wishlist AS scaled_wishlist,
    scaled.cart AS scaled_cart,
    scaled.line_count AS scaled_unique_purchases,
    scaled.units AS scaled_purchases
FROM joined_signals AS raw
JOIN scaled_signals AS scaled USING (mode, grain, entity)
WHERE mode = 'all_time' AND grain = 'product'
