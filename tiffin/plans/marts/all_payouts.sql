-- The rows of both reports as one list.
-- uses: settlement_report, courier_ledger_backfill
SELECT 'settlement' AS mart, restaurant_id AS payee_id, settlement_date AS period_start,
       orders_count, orders_total_sum, order_processing_fee, restaurant_reward_sum AS reward_sum
FROM settlement_report
UNION ALL
SELECT 'ledger', courier_id, make_date(settlement_year, settlement_month, 1),
       orders_count, orders_total_sum, order_processing_fee, courier_reward_sum
FROM courier_ledger_backfill
