-- The feeds as they come back from CSV: unchanged, but for empty text and NaN.
-- uses: feed_rows
SELECT
    feed, nullif(id, '') AS id, product_id, nullif(brand, '') AS brand, nullif(category, '') AS category,
    nullif(name, '') AS name, price, quantity, nullif(original_timestamp, '') AS original_timestamp,
    nullif(products, '') AS products
FROM feed_rows
