-- The all-time product ranking under the importances 0.1, 0.6 and 0.3. Positions follow the scores to the last bit,
-- so the weights are derived and summed in the same order as in the job.
-- uses: product_feature_tables
SELECT * EXCLUDE (w_purchase, w_clicks, w_wishlist, w_cart),
    row_number() OVER (ORDER BY popularity_score DESC NULLS LAST, product_id) AS position
FROM (
    SELECT
        product_id,
        scaled_clicks AS clicks,
        scaled_wishlist AS adds_to_cart_from_wishlist,
        scaled_cart AS no_of_adds_to_cart,
        scaled_purchases AS no_of_purchases,
        0.6e0 - 0.15e0 AS w_purchase,
        0.1e0 * (1 - w_purchase) AS w_clicks,
        0.6e0 * (1 - w_purchase) AS w_wishlist,
        0.3e0 * (1 - w_purchase) AS w_cart,
        (w_clicks * scaled_clicks + w_wishlist * scaled_wishlist + w_cart * scaled_cart + w_purchase * scaled_purchases)
            / (w_clicks + w_wishlist + w_cart + w_purchase) AS popularity_score
    FROM product_feature_tables
)
