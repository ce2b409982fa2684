"""Decode raw feed rows into flat, typed records, and tag invalid ones with a rejection reason.

Decoders return every record with a ``reason``, which is null for valid records. From this layer
on, natural keys are named ``*_key`` to distinguish them from the warehouse's surrogate ``*_id``
columns.
"""
