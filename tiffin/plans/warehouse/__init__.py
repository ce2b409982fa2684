"""End-to-end warehouse loads, from the raw feeds to the payout reports."""
