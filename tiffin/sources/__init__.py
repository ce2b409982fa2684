"""Readers for the source systems: Parquet feeds, a database, JSON exports and a paginated API."""
