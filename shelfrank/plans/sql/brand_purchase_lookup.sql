-- One brand's order lines per period.
-- uses: period_totals
SELECT period, entity AS brand, event_count AS no_of_unique_purchases, quantity_sum AS no_of_purchases, price_sum
FROM period_totals
WHERE period <> 'month' AND feed = 'order_completed' AND grain = 'brand' AND entity = 'Velmorrix'
