-- The category of each brand's last view.
-- uses: feed_rows
SELECT brand, category, event_time AS last_viewed, count(DISTINCT category) OVER (PARTITION BY brand) AS category_count
FROM feed_rows
WHERE feed = 'product_viewed' AND brand IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY brand ORDER BY event_time DESC NULLS LAST, id DESC NULLS LAST, category DESC NULLS LAST
) = 1
