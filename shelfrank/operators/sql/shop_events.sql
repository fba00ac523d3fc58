-- Everything that counts towards a score, with its age on 1 July 2023 at noon and its weight at rate 1.3.
-- uses: feed_rows, order_lines_clean
SELECT
    *,
    CAST(event_time AS DATE) AS event_date,
    CAST(floor(date_diff('microsecond', event_time, TIMESTAMP '2023-07-01 12:00:00') / 864e8) AS BIGINT) AS age_days,
    CASE WHEN age_days = 0 THEN 1 WHEN age_days > 0 THEN 1 / ln(1.3e0 * age_days) END AS recency_weight
FROM (
    SELECT feed, id, product_id, brand, category, price, quantity, event_time
    FROM feed_rows
    WHERE feed <> 'order_completed'
    UNION ALL
    SELECT 'order_completed', order_id, product_id, brand, category, price, quantity, event_time
    FROM order_lines_clean
)
