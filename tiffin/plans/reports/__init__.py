"""Reports for finance, courier management and marketing.

Reports that take a ``Model`` can run on a loaded warehouse or directly on the raw feeds.
"""
