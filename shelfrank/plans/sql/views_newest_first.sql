-- All views, numbered from the newest.
-- uses: feed_rows
SELECT
    row_number() OVER (ORDER BY event_time DESC NULLS LAST, id, product_id, brand) AS position,
    event_time, id, product_id, brand
FROM feed_rows
WHERE feed = 'product_viewed'
