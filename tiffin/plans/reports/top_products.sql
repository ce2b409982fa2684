-- Each restaurant's three products with the most revenue per month.
-- uses: fct_product_sales, dm_orders, dm_products
SELECT restaurant_id, month_start,
       (row_number() OVER (PARTITION BY restaurant_id, month_start
                           ORDER BY revenue DESC, product_id))::INTEGER AS place,
       product_id, product_name, units, revenue
FROM (
    SELECT restaurant_key AS restaurant_id, date_trunc('month', order_ts)::DATE AS month_start,
           product_key AS product_id, sum(count)::BIGINT AS units,
           sum(total_sum)::DECIMAL(24, 2) AS revenue
    FROM fct_product_sales JOIN dm_orders USING (order_key)
    GROUP BY ALL
)
JOIN dm_products USING (product_id)
QUALIFY place <= 3
