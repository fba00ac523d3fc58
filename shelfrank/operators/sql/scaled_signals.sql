-- Each mode's signals min-max scaled, and their score under the importances 0.1, 0.6 and 0.3. Mode 'plain' has the
-- entities of 'recency' without the weighting.
-- uses: joined_signals
SELECT
    *,
    CASE
        WHEN mode = 'all_time' THEN 0.5 * units + 0.05 * clicks + 0.3 * wishlist + 0.15 * cart
        ELSE 0.35 * units + 0.065 * clicks + 0.39 * wishlist + 0.195 * cart
    END AS popularity_score
FROM (
    SELECT
        mode, grain, entity,
        (clicks - min(clicks) OVER w) / nullif(max(clicks) OVER w - min(clicks) OVER w, 0) AS clicks,
        (wishlist - min(wishlist) OVER w) / nullif(max(wishlist) OVER w - min(wishlist) OVER w, 0) AS wishlist,
        (cart - min(cart) OVER w) / nullif(max(cart) OVER w - min(cart) OVER w, 0) AS cart,
        (line_count - min(line_count) OVER w) / nullif(max(line_count) OVER w - min(line_count) OVER w, 0) AS line_count,
        (units - min(units) OVER w) / nullif(max(units) OVER w - min(units) OVER w, 0) AS units
    FROM (
        SELECT replace(mode, 'recency', 'plain') AS mode, grain, entity, clicks, wishlist, cart, line_count, units
        FROM joined_signals
        UNION ALL
        SELECT
            mode, grain, entity, weighted_clicks, weighted_adds_to_wishlist, weighted_adds_to_cart,
            weighted_unique_purchases, weighted_purchases
        FROM joined_signals
        WHERE mode = 'recency'
    )
    WINDOW w AS (PARTITION BY mode, grain)
)
