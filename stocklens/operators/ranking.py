"""Positions and running sums over one global order of rows.

A window without a partition key sends every row to one task. Here rows are dealt
to ranges of the order first; only one row per range, its totals, takes part in the
global pass, and each range counts on from the totals before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.common import materialize


def in_order(rows: DataFrame, order: list[Column], position: str = "position",
             sums: dict[str, str] | None = None) -> DataFrame:
    """Add each row's ``position`` (from 1) in the order, and per entry of ``sums``
    (new column: summed column) the sum over all rows up to and including it.

    The order should tell rows apart; equal ones take positions in any order. A
    null counts as nothing in a sum; before the first value the sum is 0.
    """
    sums = sums or {}
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    # The place of a row must not change between the two reads, so it is written. Its
    # upper bits number the range, its lower 33 bits the rows of the range from 0.
    placed = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                         .withColumn("_at", F.monotonically_increasing_id())
                         .withColumn("_range", F.shiftright("_at", 33)))
    totals = placed.groupBy("_range").agg(F.count("*").alias("_count"), *[
        F.sum(column).alias(f"_{name}") for name, column in sums.items()])
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select("_range", *[
        F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(c)
        for c in ["_count", *(f"_{name}" for name in sums)]])
    upto = Window.partitionBy("_range").orderBy("_at").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return placed.join(F.broadcast(before), "_range").select(
        *rows.columns,
        (F.col("_at").bitwiseAND((1 << 33) - 1) + 1 + F.col("_count")).alias(position),
        *[(F.coalesce(F.sum(column).over(upto), F.lit(0)) + F.col(f"_{name}")).alias(name)
          for name, column in sums.items()])
