-- Weighted totals per feed and category.
-- uses: period_totals
SELECT feed, entity AS category, event_count, weight_sum, event_count * weight_sum AS weighted_events
FROM period_totals
WHERE period = 'all_time' AND grain = 'category' AND feed <> 'wishlist_to_cart'
