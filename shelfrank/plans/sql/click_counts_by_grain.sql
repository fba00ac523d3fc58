-- Ranked view counts per grain.
-- uses: period_totals
SELECT
    grain, entity, event_count AS clicks,
    row_number() OVER (PARTITION BY grain ORDER BY event_count DESC, entity) AS position
FROM period_totals
WHERE period = 'all_time' AND feed = 'product_viewed'
