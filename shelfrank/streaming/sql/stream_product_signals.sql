-- The product totals once every row has been taken in.
-- uses: product_totals
SELECT *, least(clicks, adds_to_cart_from_wishlist, no_of_adds_to_cart, no_of_unique_purchases) > 0 AS scorable
FROM product_totals
