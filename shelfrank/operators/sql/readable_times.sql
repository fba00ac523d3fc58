-- Every readable time text of the feeds, with the time it stands for.
SELECT time_text, CAST(kept AS TIMESTAMP) AS moment
FROM (
    SELECT DISTINCT time_text, array_to_string(string_split(time_text, ' ')[1:2], ' ') AS kept
    FROM (
        SELECT unnest([original_timestamp, "timestamp"]) AS time_text FROM product_viewed
        UNION ALL SELECT unnest([original_timestamp, "timestamp"]) FROM order_completed
        UNION ALL SELECT unnest([original_timestamp, "timestamp"]) FROM wishlist_to_cart
        UNION ALL SELECT unnest([original_timestamp, "timestamp"]) FROM wishlist_adds
        UNION ALL SELECT unnest([original_timestamp, "timestamp"]) FROM cart_adds
    )
)
WHERE regexp_full_match(kept, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?')
  AND kept NOT LIKE '0000%'
  AND strftime(TRY_CAST(kept AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = kept[1:19]
