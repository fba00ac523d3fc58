-- Product scores under every usable profile.
-- uses: product_feature_tables
WITH shares AS (
    SELECT
        profile_id,
        click_importance + wishlist_importance + cart_importance AS total,
        greatest(click_importance / total, wishlist_importance / total, cart_importance / total) AS largest,
        CASE WHEN largest > 0.5 THEN largest - 0.15 ELSE largest + 0.15 END AS w_purchase,
        click_importance / total * (1 - w_purchase) AS w_clicks,
        wishlist_importance / total * (1 - w_purchase) AS w_wishlist,
        cart_importance / total * (1 - w_purchase) AS w_cart
    FROM importance_profiles
    WHERE isfinite(total) AND total <> 0
), scores AS (
    SELECT
        profile_id, product_id, w_purchase, w_clicks, w_wishlist, w_cart,
        w_purchase * scaled_purchases + w_clicks * scaled_clicks + w_wishlist * scaled_wishlist + w_cart * scaled_cart
            AS popularity_score
    FROM (SELECT *, unnest((SELECT list(profile_id) FROM shares)) AS profile_id FROM product_feature_tables)
    JOIN shares USING (profile_id)
)
SELECT
    *,
    (popularity_score - min(popularity_score) OVER w)
        / coalesce(nullif(max(popularity_score) OVER w - min(popularity_score) OVER w, 0), 1) AS rescaled_score
FROM scores
WINDOW w AS (PARTITION BY profile_id)
