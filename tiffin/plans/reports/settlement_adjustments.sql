-- Sales paid after their order's day, by the day of payment.
-- uses: sales_star, payment_lines
SELECT restaurant_id, order_day AS settlement_date, event_ts::DATE AS booked_date,
       count(DISTINCT event_id) AS payments, sum(total_sum)::DECIMAL(19, 5) AS total_change,
       sum(0.75 * total_sum - sales_star.bonus_payment)::DECIMAL(19, 5) AS reward_change
FROM sales_star JOIN payment_lines USING (event_id, line_no)
WHERE event_ts::DATE > order_day
GROUP BY ALL
