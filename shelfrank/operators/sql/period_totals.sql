-- The totals of every feed per period, grain and entity.
-- uses: grain_events
SELECT
    period, grain, entity, feed,
    count(*) AS event_count,
    coalesce(sum(price), 0) AS price_sum,
    coalesce(sum(quantity), 0) AS quantity_sum,
    coalesce(sum(recency_weight), 0) AS weight_sum
FROM (
    SELECT 'all_time' AS period, * FROM grain_events
    UNION ALL SELECT 'fortnight', * FROM grain_events WHERE event_date > DATE '2023-06-17'
    UNION ALL SELECT 'month', * FROM grain_events WHERE event_date > DATE '2023-06-01'
)
GROUP BY ALL
