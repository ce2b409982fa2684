-- Daily transfers, found by carrying each restaurant's debt from one settled day to the next.
-- uses: settlement_report
WITH RECURSIVE days AS (
    SELECT restaurant_id, settlement_date, restaurant_reward_sum AS reward,
           row_number() OVER (PARTITION BY restaurant_id ORDER BY settlement_date) AS day_no
    FROM settlement_report
), accounts AS (
    SELECT *, reward AS due FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, (days.reward + least(due, 0))::DECIMAL(19, 5)
    FROM accounts
    JOIN days ON days.restaurant_id = accounts.restaurant_id AND days.day_no = accounts.day_no + 1
)
SELECT restaurant_id, settlement_date, reward, greatest(due, 0)::DECIMAL(19, 5) AS transfer,
       greatest(-due, 0)::DECIMAL(19, 5) AS debt
FROM accounts
