"""Parquet table storage, load cursors and the shared scratch directory."""
