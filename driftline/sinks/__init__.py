"""Idempotent sinks: batch-partitioned tables, counter deltas, outbox, rejects and snapshots."""
