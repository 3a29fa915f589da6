"""stocklens: stock, sales and demand analytics as Spark DataFrame jobs.

Operators in :mod:`stocklens.operators` are pure functions from DataFrames to
DataFrames. :mod:`stocklens.plans` wires them to stored tables and holds the
jobs that write results; :mod:`stocklens.streaming` holds the Structured
Streaming versions of the ledger and its aggregates.
"""

DEFAULT_AS_OF = "2026-01-01 00:00:00"
