-- Unscaled recency-weighted brand signals.
-- uses: joined_signals
SELECT
    entity AS brand, weighted_clicks, weighted_adds_to_wishlist, weighted_adds_to_cart, weighted_unique_purchases,
    weighted_purchases
FROM joined_signals
WHERE mode = 'recency' AND grain = 'brand'
