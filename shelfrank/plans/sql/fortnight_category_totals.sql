-- The last fortnight per feed and category, with line categories from that fortnight's views.
-- uses: feed_rows, repaired_lines
SELECT
    feed, category,
    count(*) AS event_count,
    coalesce(sum(price), 0) AS price_sum,
    CASE WHEN feed IN ('cart_adds', 'order_completed') THEN coalesce(sum(quantity), 0) END AS quantity_sum
FROM (
    SELECT feed, category, price, quantity, event_date
    FROM feed_rows
    WHERE feed IN ('product_viewed', 'wishlist_adds', 'cart_adds')
    UNION ALL
    SELECT 'order_completed', coalesce(category, viewed_category, 'not set'), price, quantity, event_date
    FROM repaired_lines
    LEFT JOIN (
        SELECT DISTINCT ON (brand) brand, category AS viewed_category
        FROM feed_rows
        WHERE feed = 'product_viewed' AND event_date > DATE '2023-06-17'
        ORDER BY brand, event_time DESC, id DESC NULLS LAST, category DESC NULLS LAST
    ) USING (brand)
)
WHERE event_date > DATE '2023-06-17' AND category IS NOT NULL
GROUP BY feed, category
