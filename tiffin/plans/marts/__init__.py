"""The two payout reports: the daily restaurant settlement and the monthly courier ledger."""
