-- What becomes of every record in each mode of scoring products, as of 1 July 2023.
-- uses: feed_rows, readable_payloads, shop_events
WITH records AS (
    SELECT feed, product_id, event_date, false AS no_lines FROM shop_events
    UNION ALL
    SELECT feed, NULL, event_date, true
    FROM feed_rows LEFT JOIN readable_payloads USING (products)
    WHERE feed = 'order_completed' AND coalesce(item_count, 0) = 0
), staged AS (
    SELECT
        mode, feed, product_id,
        CASE
            WHEN no_lines THEN 'no_lines'
            WHEN cutoff IS NOT NULL AND event_date IS NULL THEN 'undated'
            WHEN event_date <= cutoff THEN 'too_old'
            WHEN product_id IS NULL THEN 'no_product'
        END AS loss
    FROM records
    JOIN (VALUES
        ('all_time', 'wishlist_adds', NULL),
        ('fortnight', 'wishlist_to_cart', DATE '2023-06-17'),
        ('month', 'wishlist_to_cart', DATE '2023-06-01'),
        ('recency', 'wishlist_to_cart', NULL)
    ) AS modes (mode, unread_feed, cutoff) ON feed <> unread_feed
), scored AS (
    SELECT mode, product_id, 'scored' AS fate FROM staged WHERE loss IS NULL GROUP BY ALL HAVING count(DISTINCT feed) = 4
)
SELECT
    mode, feed, coalesce(loss, fate, 'not_in_all_feeds') AS outcome,
    count(*) AS record_count, count(DISTINCT product_id) AS product_count
FROM staged LEFT JOIN scored USING (mode, product_id)
GROUP BY ALL
