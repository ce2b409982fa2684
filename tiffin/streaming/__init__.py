"""Structured Streaming jobs that load the warehouse.

Payments can arrive weeks late and deliveries can be resent at any time, so no watermark delay is
long enough to handle late data and duplicates. Deduplication state is therefore kept in the stored
tables, and every micro-batch uses the same idempotent writes as a scheduled batch.
"""
