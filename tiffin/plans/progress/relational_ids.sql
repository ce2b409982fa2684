-- The rows of the three relational feeds, with their batch limits.
SELECT 'bonus_ranks' AS workflow_key, id, 1 AS batch_limit FROM bonus_ranks
UNION ALL SELECT 'bonus_users', id, 100 FROM bonus_users
UNION ALL SELECT 'bonus_outbox', id, 20000 FROM bonus_outbox
