-- Every view's age and weight.
-- uses: shop_events
SELECT id, product_id, event_time, age_days, recency_weight
FROM shop_events
WHERE feed = 'product_viewed'
