"""Queries and jobs over stored tables.

Each query function takes ``(spark, root)``: ``root`` is the folder holding
the tables as ``<name>.parquet``. Queries return a DataFrame and write
nothing; job functions (``run_*``) also write their outputs to folders given
as arguments. SQL constants beside a query state the same result in plain
SQL over views named after the tables; the tests compare the two.
"""
