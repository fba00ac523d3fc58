-- Recency-weighted product scores.
-- uses: scaled_signals
SELECT
    CAST(entity AS BIGINT) AS product_id, clicks AS weighted_clicks, wishlist AS weighted_adds_to_wishlist,
    cart AS weighted_adds_to_cart, units AS weighted_purchases, popularity_score
FROM scaled_signals
WHERE mode = 'recency' AND grain = 'product'
