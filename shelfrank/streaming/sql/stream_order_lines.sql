-- The line table once every order has been taken in.
-- uses: order_lines_clean
SELECT * FROM order_lines_clean
