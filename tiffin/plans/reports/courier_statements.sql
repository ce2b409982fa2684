-- The pay for every delivery.
-- uses: priced_deliveries
SELECT delivery_key, courier_key AS courier_id, month_start, tier,
       order_pay::DECIMAL(19, 5) AS order_pay, least_pay > share * total_sum AS floor_applied,
       tip_pay::DECIMAL(19, 5) AS tip_pay
FROM priced_deliveries
