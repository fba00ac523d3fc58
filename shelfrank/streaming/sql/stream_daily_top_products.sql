-- Each day's ten most viewed products, a repeated view counting once.
-- uses: feed_rows
SELECT
    event_date,
    CAST(row_number() OVER (PARTITION BY event_date ORDER BY clicks DESC, product_id) AS INTEGER) AS position,
    product_id, clicks
FROM (
    SELECT event_date, product_id, count(DISTINCT id) + count(*) FILTER (id IS NULL) AS clicks
    FROM feed_rows
    WHERE feed = 'product_viewed' AND product_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY event_date, product_id
)
QUALIFY position <= 10
