-- Fees and tip commission against courier pay, per restaurant and month.
-- uses: settlement_report, priced_deliveries
WITH income AS (
    SELECT restaurant_id, date_trunc('month', settlement_date)::DATE AS month_start,
           sum(order_processing_fee) AS fees
    FROM settlement_report GROUP BY ALL
), costs AS (
    SELECT restaurant_key AS restaurant_id, month_start, sum(0.05 * tip_sum) AS commission,
           sum(order_pay) AS pay
    FROM priced_deliveries GROUP BY ALL
)
SELECT restaurant_id, month_start, coalesce(fees, 0)::DECIMAL(19, 5) AS fee_income,
       coalesce(commission, 0)::DECIMAL(19, 5) AS tip_income,
       coalesce(pay, 0)::DECIMAL(19, 5) AS courier_cost,
       (fee_income + tip_income - courier_cost)::DECIMAL(19, 5) AS margin
FROM income FULL JOIN costs USING (restaurant_id, month_start)
