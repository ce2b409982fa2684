-- Loaded and waiting rows per run when children arrive first; "since" is the run with the parents.
-- uses: final_orders, payment_lines, dm_deliveries, dm_orders, fct_product_sales, fct_deliveries
SELECT run_no, table_name, if(run_no >= since, loadable, 0) AS loaded_rows,
       offered - loaded_rows AS waiting_rows
FROM (
    SELECT *, unnest([1, 2, 3]) AS run_no
    FROM (
        SELECT 'dm_orders' AS table_name, 2 AS since, count(*) AS loadable,
               (SELECT count(*) FROM final_orders) AS offered
        FROM dm_orders
        UNION ALL
        SELECT 'fct_product_sales', 2, count(*), (SELECT count(*) FROM payment_lines)
        FROM fct_product_sales
        UNION ALL
        SELECT 'fct_deliveries', 3, count(*), (SELECT count(*) FROM dm_deliveries)
        FROM fct_deliveries
    )
)
