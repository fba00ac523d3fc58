-- Each product's busiest seven dates.
-- uses: feed_rows
WITH daily AS (
    SELECT product_id, event_date, count(*) AS view_count
    FROM feed_rows
    WHERE feed = 'product_viewed' AND product_id IS NOT NULL AND event_date IS NOT NULL
    GROUP BY ALL
), weeks AS (
    SELECT product_id, opening.event_date, opening.view_count, sum(inside.view_count) AS week_views
    FROM daily AS opening
    JOIN daily AS inside USING (product_id)
    WHERE inside.event_date BETWEEN opening.event_date AND opening.event_date + 6
    GROUP BY ALL
)
SELECT
    product_id,
    CAST(sum(view_count) AS BIGINT) AS clicks,
    first(event_date ORDER BY week_views DESC, event_date) AS peak_start,
    CAST(max(week_views) AS BIGINT) AS peak_clicks,
    peak_clicks / clicks AS peak_share,
    CAST(coalesce(sum(view_count) FILTER (event_date > DATE '2023-06-17'), 0) AS BIGINT) AS fortnight_clicks
FROM weeks
GROUP BY product_id
