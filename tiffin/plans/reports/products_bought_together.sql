-- The pairs of products that share at least three of a restaurant's orders.
-- uses: fct_product_sales, dm_orders
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_key, product_key) AS with_product,
           count(DISTINCT order_key) OVER (PARTITION BY restaurant_key) AS baskets
    FROM (
        SELECT DISTINCT restaurant_key, order_key, product_key
        FROM fct_product_sales JOIN dm_orders USING (order_key)
    )
), pairs AS (
    SELECT a.restaurant_key AS restaurant_id, a.product_key AS product_a,
           b.product_key AS product_b, count(*) AS orders_both, a.with_product AS orders_a,
           b.with_product AS orders_b, a.baskets AS restaurant_orders
    FROM items a JOIN items b ON a.order_key = b.order_key AND a.product_key < b.product_key
    GROUP BY ALL
)
SELECT *, orders_both::DOUBLE * restaurant_orders / (orders_a::DOUBLE * orders_b) AS lift
FROM pairs
WHERE orders_both >= 3
