-- The ledger of February 2024.
-- uses: courier_ledger_backfill
FROM courier_ledger_backfill WHERE settlement_year = 2024 AND settlement_month = 2
