-- Distinct viewed brands per period, null counting as one.
-- uses: feed_rows
SELECT 'all_time' AS period, count(*) AS brand_count
FROM (SELECT DISTINCT brand FROM product_viewed)
UNION ALL
SELECT 'fortnight', count(*)
FROM (SELECT DISTINCT brand FROM feed_rows WHERE feed = 'product_viewed' AND event_date > DATE '2023-06-17')
