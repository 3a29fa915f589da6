"""Small shared pieces: size-checked broadcast, request de-duplication."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest estimated size of a side that is broadcast by an explicit hint.
# Above it the join is left to the planner (sort-merge, or a broadcast that
# adaptive execution chooses from runtime sizes).
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """Optimizer's size estimate of a DataFrame, without running it."""
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().toString())
    except Exception:
        return None


def small(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast only when the side is known to be small."""
    size = estimated_bytes(df)
    if size is not None and size <= limit:
        return F.broadcast(df)
    return df


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per request: redelivered copies share ``seq`` and content.

    Requests are hash-partitioned by ``seq`` into the session's shuffle
    partition count before de-duplication. The per-row work that follows
    (JSON parsing, validation) then runs on that many tasks however few
    files the requests arrived in, and the de-duplication needs no second
    exchange.
    """
    parts = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return requests.repartition(parts, "seq").dropDuplicates(["seq"])


def ts_lit(value) -> Column:
    """A UTC timestamp literal from text, a date or a datetime."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.isoformat() + " 00:00:00"
    return F.to_timestamp(F.lit(str(value)))


def date_lit(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.to_date(F.lit(str(value)[:10]))


def day_range(ts: Column, start=None, end=None) -> Column:
    """Inclusive whole-day bounds on the UTC date of a timestamp, written as
    timestamp comparisons so they reach the Parquet scan."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (ts >= ts_lit(str(start)[:10] + " 00:00:00"))
    if end is not None:
        cond = cond & (ts < F.date_add(date_lit(end), 1).cast("timestamp"))
    return cond


def ship_by_value(module_name: str) -> None:
    """Serialise this package's functions by value when they run in Python
    workers, so executors need no installed copy of the package."""
    import sys

    from pyspark import cloudpickle

    package = sys.modules.get(module_name.split(".")[0])
    if package is not None:
        try:
            cloudpickle.register_pickle_by_value(package)
        except Exception:
            pass


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to the session's checkpoint folder and continue
    from the written copy. Used where a plan would otherwise recompute a
    shared input in several branches; it also cuts the lineage, so a lost
    executor does not replay the upstream stages."""
    from stocklens.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    cached = df.persist()
    try:
        return cached.checkpoint(eager=True)
    finally:
        cached.unpersist()
