"""Plan and audit incremental extraction: next batches, backlog size and missed versions."""
