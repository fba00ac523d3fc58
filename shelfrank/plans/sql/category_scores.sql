-- All-time category scores.
-- uses: scaled_signals
SELECT
    entity AS category, clicks, wishlist AS adds_to_cart_from_wishlist, cart AS no_of_adds_to_cart,
    units AS no_of_purchases, popularity_score
FROM scaled_signals
WHERE mode = 'all_time' AND grain = 'category'
