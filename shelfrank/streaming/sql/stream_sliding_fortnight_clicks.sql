-- Each brand's views in every 14-day window.
-- uses: feed_rows
SELECT last_date - 13 AS first_date, last_date, brand, count(*) AS clicks
FROM (
    SELECT brand, event_date + CAST(unnest(range(14)) AS INTEGER) AS last_date
    FROM feed_rows
    WHERE feed = 'product_viewed' AND brand IS NOT NULL AND event_date IS NOT NULL
)
GROUP BY last_date, brand
