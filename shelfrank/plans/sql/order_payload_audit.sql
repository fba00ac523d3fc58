-- Orders and items per date and payload status.
-- uses: feed_rows, readable_payloads, repaired_lines
SELECT
    event_date, status,
    count(*) FILTER (is_order) AS orders,
    count(*) FILTER (NOT is_order) AS item_count,
    count(*) FILTER (lacks_id) AS items_without_id,
    count(*) FILTER (lacks_brand) AS items_without_brand
FROM (
    SELECT
        event_date,
        CASE
            WHEN products IS NULL THEN 'missing'
            WHEN item_count IS NULL THEN 'unreadable'
            WHEN item_count = 0 THEN 'empty'
            ELSE 'ok'
        END AS status,
        true AS is_order, false AS lacks_id, false AS lacks_brand
    FROM feed_rows
    LEFT JOIN readable_payloads USING (products)
    WHERE feed = 'order_completed'
    UNION ALL
    SELECT event_date, 'ok', false, product_id IS NULL, brand IS NULL FROM repaired_lines
)
GROUP BY ALL
