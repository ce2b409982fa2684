"""Data-quality audits of the raw feeds, and reconciliation across the source systems."""
