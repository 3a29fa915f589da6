"""Pages of long lists, newest first, without sorting the whole list.

Rows are counted per span of time: per day, then within the days that hold the page per
minute, until few rows are left to sort. The counts are bounded by the calendar.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.common import ts_lit

SORTED_ROWS = 100_000  # spans of up to this many rows are sorted as they are
SPANS = {"day": dt.timedelta(days=1), "minute": dt.timedelta(minutes=1)}


def page_of(rows: DataFrame, time: str, key: str, page: int = 1, limit: int = 20,
            total: int | None = None) -> DataFrame:
    """Positions (page - 1) * limit + 1 to page * limit of the rows ordered by ``time``,
    newest first and nulls last, then by the largest ``key``.

    Adds ``row_number``, ``total`` (all rows, unless given) and ``total_pages``.
    """
    if page < 1 or limit < 1:
        raise ValueError("page and limit must be at least 1")
    first, last = (page - 1) * limit, page * limit  # positions from 0, the last one excluded
    found, count = rows, None
    for unit, length in SPANS.items():
        spans = [(r["_at"], r["count"]) for r in found.groupBy(
            F.date_trunc(unit, time).cast("string").alias("_at")).count().collect()]
        spans.sort(key=lambda s: (s[0] is not None, s[0] or ""), reverse=True)
        if count is None:
            count = sum(n for _, n in spans)
        held, at = [], 0
        for start, n in spans:
            if at < last and at + n > first:
                held.append((start, n))
            elif at + n <= first:  # wholly before the page
                first, last, at = first - n, last - n, at - n
            at += n
        times = [dt.datetime.fromisoformat(start) for start, _ in held if start]
        inside = F.lit(False)
        if times:
            inside = (F.col(time) >= ts_lit(min(times))) & (F.col(time) < ts_lit(max(times) + length))
        if len(times) < len(held):
            inside = inside | F.col(time).isNull()
        found = found.where(inside)
        if sum(n for _, n in held) <= SORTED_ROWS:
            break
    order = [F.desc_nulls_last(time), F.desc(key)]
    shown = found.orderBy(*order).limit(last).withColumn("_place", F.row_number().over(
        Window.orderBy(*order)))
    total = count if total is None else total
    return shown.where(F.col("_place") > first).select(
        (F.col("_place") + (page - 1) * limit - first).cast("long").alias("row_number"), *rows.columns,
        F.lit(total).cast("long").alias("total"),
        F.lit(-(-total // limit)).cast("long").alias("total_pages"))
