-- Unscaled brand signals of the last fortnight.
-- uses: joined_signals
SELECT
    entity AS brand, clicks, wishlist AS no_of_adds_to_wishlist, cart AS no_of_adds_to_cart,
    line_count AS no_of_unique_purchases, units AS no_of_purchases,
    purchase_price, wishlist_price, cart_price, cart_quantity
FROM joined_signals
WHERE mode = 'fortnight' AND grain = 'brand'
