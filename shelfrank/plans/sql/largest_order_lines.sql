-- The 100 lines with the greatest quantity.
-- uses: repaired_lines
SELECT
    CAST(row_number() OVER (ORDER BY quantity DESC, price DESC, order_id, item_no, product_id, brand) AS INTEGER)
        AS position,
    order_id, item_no, product_id, brand, price, quantity
FROM repaired_lines
QUALIFY position <= 100
