-- Products that some feed lacks.
-- uses: product_totals
SELECT
    *,
    concat_ws(
        ',',
        CASE WHEN clicks = 0 THEN 'clicks' END,
        CASE WHEN adds_to_cart_from_wishlist = 0 THEN 'wishlist' END,
        CASE WHEN no_of_adds_to_cart = 0 THEN 'cart' END,
        CASE WHEN no_of_unique_purchases = 0 THEN 'purchases' END
    ) AS missing_signals
FROM product_totals
WHERE missing_signals <> ''
