-- Brand signals and scores of the 14 dates ending on each day.
-- uses: shop_events
SELECT
    *,
    0.35 * (no_of_purchases - min(no_of_purchases) OVER w)
        / nullif(max(no_of_purchases) OVER w - min(no_of_purchases) OVER w, 0)
    + 0.065e0 * (clicks - min(clicks) OVER w)
        / nullif(max(clicks) OVER w - min(clicks) OVER w, 0)
    + 0.39e0 * (no_of_adds_to_wishlist - min(no_of_adds_to_wishlist) OVER w)
        / nullif(max(no_of_adds_to_wishlist) OVER w - min(no_of_adds_to_wishlist) OVER w, 0)
    + 0.195e0 * (no_of_adds_to_cart - min(no_of_adds_to_cart) OVER w)
        / nullif(max(no_of_adds_to_cart) OVER w - min(no_of_adds_to_cart) OVER w, 0) AS popularity_score
FROM (
    SELECT
        as_of, brand,
        count(*) FILTER (feed = 'product_viewed') AS clicks,
        count(*) FILTER (feed = 'wishlist_adds') AS no_of_adds_to_wishlist,
        count(*) FILTER (feed = 'cart_adds') AS no_of_adds_to_cart,
        sum(quantity) FILTER (feed = 'order_completed') AS no_of_purchases
    FROM (SELECT *, event_date + CAST(unnest(range(14)) AS INTEGER) AS as_of FROM shop_events)
    WHERE brand IS NOT NULL AND feed <> 'wishlist_to_cart' AND as_of BETWEEN DATE '2023-04-18' AND DATE '2023-07-01'
    GROUP BY as_of, brand
    HAVING count(DISTINCT feed) = 4
)
WINDOW w AS (PARTITION BY as_of)
