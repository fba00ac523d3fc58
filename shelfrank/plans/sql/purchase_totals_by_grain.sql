-- Order lines per grain.
-- uses: period_totals
SELECT grain, entity, event_count AS no_of_unique_purchases, quantity_sum AS no_of_purchases, price_sum
FROM period_totals
WHERE period = 'all_time' AND feed = 'order_completed'
