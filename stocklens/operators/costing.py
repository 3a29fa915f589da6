"""Gross profit with each unit sold costed at what was paid for it, first in, first out.

Number a product's units in the order of receipt. What the first n of them cost is a line
of straight pieces, one for each receipt, so a sale of the units from m to n costs the
line's height at n less that at m. Both ends look up the last receipt that begins
before them. Sales are never matched with receipts one by one, and a product with any
number of movements is cut into stretches of its units.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.ledger import running_sums, seq_buckets

STRETCH = 1_000_000  # units; each movement has at least one, which bounds a stretch's rows
SORTED = 200_000  # movements that a task sorts at a time, about


def sorting_tasks(tx: DataFrame) -> int:
    """Tasks to sort the movements with, so that a task's memory stays the same however
    many there are."""
    usual = int(tx.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(usual, tx.count() // SORTED + 1)


def fifo_profit(tx: DataFrame, products: DataFrame) -> DataFrame:
    """Monthly units, revenue, cost and gross profit per product.

    Units received without a price, and units sold beyond all receipts, cost the product's
    cost price, or its selling price where that isn't known. Undated sales and those
    without an amount use up their units but appear in no month.
    """
    def cents(price):
        return (price * 100).cast("long")

    own = products.select("product_id", cents(F.coalesce("cost_price", "unit_price")).alias("own"))
    moves = tx.where(F.col("transaction_type").isin("in", "out") & (F.col("quantity") > 0)).join(
        own, "product_id").select(
        "product_id", "transaction_type", "transaction_id", "own",
        F.col("quantity").cast("long").alias("quantity"), "total_amount",
        F.date_format("transaction_date", "yyyy-MM").alias("month"),
        F.coalesce(cents(F.col("unit_price")), "own").alias("price"))
    tasks = sorting_tasks(tx)
    moves = running_sums(
        moves.withColumn("paid", F.col("quantity") * F.col("price")),
        ["product_id", "transaction_type"], "transaction_id", {"upto": "quantity", "spent": "paid"},
        seq_buckets(tx, "transaction_id"), tasks)

    first = F.col("upto") - F.col("quantity")
    receipt = F.struct(first.alias("first"), "quantity", "price",
                       (F.col("spent") - F.col("paid")).alias("before"))
    received, sold = F.col("transaction_type") == "in", F.col("month").isNotNull() & F.col(
        "total_amount").isNotNull()
    nothing = F.lit(0).cast("long")
    ends = F.array(
        F.struct(F.col("upto").alias("at"), F.lit(1).alias("sign"), F.col("quantity").alias("units"),
                 F.col("total_amount").alias("amount")),
        F.struct(first.alias("at"), F.lit(-1).alias("sign"), nothing.alias("units"),
                 F.lit(0).cast("decimal(10,2)").alias("amount")))
    points = moves.where(received | sold).select(
        "product_id", "own", "month", F.when(received, receipt).alias("receipt"),
        F.explode(F.when(received, F.slice(ends, 2, 1)).otherwise(ends)).alias("end")).select(
        "*", "end.*", F.floor(F.col("end.at") / STRETCH).alias("stretch")).drop("end")

    # Receipts begin one after another, so the last one so far is the greatest.
    earlier = Window.partitionBy("product_id").orderBy("stretch").rowsBetween(
        Window.unboundedPreceding, -1)
    before = points.groupBy("product_id", "stretch").agg(F.max("receipt").alias("_last")).select(
        "product_id", "stretch", F.max("_last").over(earlier).alias("carried"))
    inside = Window.partitionBy("product_id", "stretch").orderBy("at").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    priced = points.repartition(tasks, "product_id", "stretch").withColumn("_here", F.max("receipt").over(inside)).where("receipt is null").join(
        before, ["product_id", "stretch"]).withColumn("r", F.coalesce("_here", "carried"))
    into = F.col("at") - F.col("r.first")
    height = F.when(F.col("r").isNull(), F.col("at") * F.col("own")).otherwise(
        F.col("r.before") + F.least(into, F.col("r.quantity")) * F.col("r.price")
        + F.greatest(into - F.col("r.quantity"), nothing) * F.col("own"))
    cost = F.sum((F.col("sign") * height).cast("decimal(19,0)")) * F.lit(Decimal("0.01"))
    money = "decimal(31,2)"
    return priced.groupBy("product_id", "month").agg(
        F.sum("units").alias("units_sold"), F.sum("amount").cast(money).alias("revenue"),
        cost.cast(money).alias("cost_of_sales")).withColumn(
        "gross_profit", (F.col("revenue") - F.col("cost_of_sales")).cast(money))
