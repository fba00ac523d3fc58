-- Product scores of the last fortnight and month.
-- uses: scaled_signals
SELECT
    mode AS period, CAST(entity AS BIGINT) AS product_id, clicks, wishlist AS no_of_adds_to_wishlist,
    cart AS no_of_adds_to_cart, units AS no_of_purchases, popularity_score
FROM scaled_signals
WHERE mode IN ('fortnight', 'month') AND grain = 'product'
