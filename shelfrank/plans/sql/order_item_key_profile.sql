-- The kinds of value under each item key.
-- uses: payload_entries
SELECT
    item_key,
    count(*) AS item_count,
    count(*) FILTER (kind = 'null') AS null_values,
    count(*) FILTER (kind = 'text') AS text_values,
    count(*) FILTER (kind = 'number') AS number_values,
    count(*) FILTER (kind = 'other') AS other_values
FROM order_completed
JOIN payload_entries USING (products)
WHERE item_key IS NOT NULL
GROUP BY item_key
