"""Structured Streaming versions of the ledger and its aggregates.

Streams read Parquet files as they land in a folder, keep their progress
in a checkpoint folder, and write per-micro-batch outputs keyed by the
batch id, replaced whole when a batch is re-run after a failure, so a
restart never writes a batch twice.
"""
