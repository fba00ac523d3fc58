-- Every feed row with its parsed times.
-- uses: feed_rows
SELECT feed, id, product_id, event_time, arrival_time, event_date
FROM feed_rows
