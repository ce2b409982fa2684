-- The rank that each account's spending earns.
-- uses: payment_lines
SELECT account_id, order_user_id, spent, ranks.id AS rank_id, name AS rank_name, bonus_percent
FROM (
    SELECT id AS account_id, order_user_id, coalesce(sum(product_cost), 0)::DECIMAL(24, 2) AS spent
    FROM bonus_users LEFT JOIN payment_lines ON user_id = id
    GROUP BY ALL
)
LEFT JOIN (
    FROM bonus_ranks WHERE name IS NOT NULL AND bonus_percent >= 0 AND min_payment_threshold >= 0
) AS ranks ON min_payment_threshold <= spent
QUALIFY row_number() OVER (PARTITION BY account_id
                           ORDER BY min_payment_threshold DESC, ranks.id) = 1
