-- Recency-weighted brand signals and scores under four rates.
-- uses: shop_events
WITH weighed AS (
    SELECT *, CASE WHEN age_days = 0 THEN 1 WHEN age_days > 0 THEN 1 / nullif(ln(rate * age_days), 0) END AS weight
    FROM (SELECT *, unnest([0.51e0, 1, 1.3e0, 2]) AS rate FROM shop_events)
    WHERE brand IS NOT NULL AND feed <> 'wishlist_to_cart'
), per_feed AS (
    SELECT rate, brand, feed, count(*) AS events, sum(quantity) AS units, coalesce(sum(weight), 0) AS weights
    FROM weighed
    GROUP BY ALL
), signals AS (
    SELECT
        rate, brand,
        max(events * weights) FILTER (feed = 'product_viewed') AS viewed,
        max(events * weights) FILTER (feed = 'wishlist_adds') AS wished,
        max(events * weights) FILTER (feed = 'cart_adds') AS carted,
        max(units * weights) FILTER (feed = 'order_completed') AS bought
    FROM per_feed
    GROUP BY rate, brand
    HAVING count(*) = 4
)
SELECT
    rate, brand, viewed AS weighted_clicks, wished AS weighted_adds_to_wishlist, carted AS weighted_adds_to_cart,
    bought AS weighted_purchases,
    0.35 * (bought - min(bought) OVER w) / nullif(max(bought) OVER w - min(bought) OVER w, 0)
    + 0.065 * (viewed - min(viewed) OVER w) / nullif(max(viewed) OVER w - min(viewed) OVER w, 0)
    + 0.39 * (wished - min(wished) OVER w) / nullif(max(wished) OVER w - min(wished) OVER w, 0)
    + 0.195 * (carted - min(carted) OVER w) / nullif(max(carted) OVER w - min(carted) OVER w, 0) AS popularity_score
FROM signals
WINDOW w AS (PARTITION BY rate)
