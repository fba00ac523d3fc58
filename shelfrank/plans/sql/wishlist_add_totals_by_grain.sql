-- Wishlist adds per grain.
-- uses: period_totals
SELECT grain, entity, event_count AS no_of_adds_to_wishlist, price_sum
FROM period_totals
WHERE period = 'all_time' AND feed = 'wishlist_adds'
