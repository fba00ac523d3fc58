-- The recency-weighted brand scores once every row has been taken in.
-- uses: scaled_signals
SELECT
    entity AS brand, clicks AS weighted_clicks, wishlist AS weighted_adds_to_wishlist, cart AS weighted_adds_to_cart,
    units AS weighted_purchases, popularity_score
FROM scaled_signals
WHERE mode = 'recency' AND grain = 'brand'
