"""Typed table scans and the writers for job outputs."""

from stocklens.sources.tables import read_table, read_tables

__all__ = ["read_table", "read_tables"]
