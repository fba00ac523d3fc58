-- Per mode and grain, the entities that occur in all four feeds, with their plain and recency-weighted signals.
-- uses: period_totals
SELECT
    CASE WHEN period = 'all_time' AND wished.feed = 'wishlist_adds' THEN 'recency' ELSE period END AS mode,
    grain, entity,
    viewed.event_count AS clicks,
    wished.event_count AS wishlist,
    carted.event_count AS cart,
    bought.event_count AS line_count,
    bought.quantity_sum AS units,
    bought.price_sum AS purchase_price,
    wished.price_sum AS wishlist_price,
    carted.price_sum AS cart_price,
    carted.quantity_sum AS cart_quantity,
    viewed.event_count * viewed.weight_sum AS weighted_clicks,
    wished.event_count * wished.weight_sum AS weighted_adds_to_wishlist,
    carted.event_count * carted.weight_sum AS weighted_adds_to_cart,
    bought.event_count * bought.weight_sum AS weighted_unique_purchases,
    bought.quantity_sum * bought.weight_sum AS weighted_purchases
FROM period_totals AS viewed
JOIN period_totals AS wished USING (period, grain, entity)
JOIN period_totals AS carted USING (period, grain, entity)
JOIN period_totals AS bought USING (period, grain, entity)
WHERE viewed.feed = 'product_viewed' AND carted.feed = 'cart_adds' AND bought.feed = 'order_completed'
  AND (wished.feed = 'wishlist_adds' OR wished.feed = 'wishlist_to_cart' AND period = 'all_time')
