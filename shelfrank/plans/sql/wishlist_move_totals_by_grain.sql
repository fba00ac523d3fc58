-- Moves from wishlist to cart per grain.
-- uses: period_totals
SELECT grain, entity, event_count AS adds_to_cart_from_wishlist, price_sum
FROM period_totals
WHERE period = 'all_time' AND feed = 'wishlist_to_cart'
