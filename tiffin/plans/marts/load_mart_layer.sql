-- The whole settlement, and the ledger of January and February 2024.
-- uses: all_payouts
FROM all_payouts WHERE mart = 'settlement' OR period_start IN ('2024-01-01', '2024-02-01')
