-- Cart adds per grain.
-- uses: period_totals
SELECT grain, entity, event_count AS no_of_adds_to_cart, price_sum, quantity_sum
FROM period_totals
WHERE period = 'all_time' AND feed = 'cart_adds'
