-- The payment events that cannot be loaded.
-- uses: vetted_payments
SELECT event_id, event_ts, reason, event_value FROM vetted_payments WHERE reason IS NOT NULL
