-- Each restaurant's sorted delivery times in whole seconds, whose quantiles are estimated.
-- uses: accepted_deliveries, final_orders
SELECT restaurant_key,
       list_sort(list((epoch_us(delivered_at) - epoch_us(order_ts)) // 1000000)) AS seconds
FROM accepted_deliveries JOIN final_orders ON order_key = order_id
WHERE delivered_at >= order_ts
GROUP BY restaurant_key
