-- Each delivery once.
-- uses: accepted_deliveries
SELECT delivery_id, record_id, pulled_at, order_id, courier_id, rate, tip_sum, order_sum
FROM accepted_deliveries
