-- The served all-time brand scores, stretched over [0, 1].
-- uses: scaled_signals
SELECT
    entity AS brand, clicks, units AS no_of_purchases, line_count AS no_of_unique_purchases,
    wishlist AS adds_to_cart_from_wishlist, cart AS no_of_adds_to_cart,
    (popularity_score - min(popularity_score) OVER ())
        / coalesce(nullif(max(popularity_score) OVER () - min(popularity_score) OVER (), 0), 1) AS popularity_score
FROM scaled_signals
WHERE mode = 'all_time' AND grain = 'brand'
