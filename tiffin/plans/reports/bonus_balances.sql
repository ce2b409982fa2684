-- The bonus balance after every payment.
-- uses: payment_lines
SELECT *, used > 0 AND used > balance - granted + used AS overspent
FROM (
    SELECT event_id, user_id AS account_id, sum(bonus_grant)::DECIMAL(24, 2) AS granted,
           sum(bonus_payment)::DECIMAL(24, 2) AS used,
           (sum(sum(bonus_grant - bonus_payment))
               OVER (PARTITION BY user_id ORDER BY event_id))::DECIMAL(24, 2) AS balance
    FROM payment_lines
    GROUP BY event_id, user_id
)
