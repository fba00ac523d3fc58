-- Delays between event and arrival per feed and arrival date.
-- uses: feed_rows
SELECT
    feed,
    CAST(arrival_time AS DATE) AS arrival_date,
    count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS unknown_count,
    count(*) FILTER (delay < 0) AS ahead_count,
    count(*) FILTER (delay >= 86400) AS late_day_count,
    count(*) FILTER (delay >= 14 * 86400) AS late_fortnight_count,
    max(delay) AS max_delay_seconds
FROM (SELECT *, date_diff('microsecond', event_time, arrival_time) / 1e6 AS delay FROM feed_rows)
GROUP BY ALL
