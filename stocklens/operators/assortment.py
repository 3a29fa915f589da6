"""What the catalogue earns and holds: revenue classes, products that are ordered
together, and stock value at each month's end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.catalog import active_products
from stocklens.operators.common import date_lit, small
from stocklens.operators.ledger import reference_key
from stocklens.operators.ranking import in_order
from stocklens.operators.sales import money_total, out_movements

SIDE = 1000  # products of an order that one task pairs with the order's others


def abc_classes(tx: DataFrame, products: DataFrame, start="2025-01-01",
                end="2025-12-31") -> DataFrame:
    """Active products ranked by revenue: A up to 80 % of it all, B up to 95 %, else C.

    The share of the products before a product decides. Products without revenue are C.
    """
    revenue = out_movements(tx, start, end).groupBy("product_id").agg(money_total().alias("revenue"))
    earned = active_products(products).select("product_id").join(revenue, "product_id", "left").select(
        "product_id", F.coalesce("revenue", F.lit(0)).cast("decimal(20,2)").alias("revenue"))
    ranked = in_order(earned.where("revenue > 0"), [F.desc("revenue"), F.asc("product_id")],
                      "revenue_rank", {"_upto": "revenue"})
    total = ranked.agg(F.sum("revenue")).scalar()
    before = F.col("_upto") - F.col("revenue")
    classed = ranked.withColumn("_total", total).select(
        "product_id", "revenue", "revenue_rank",
        (F.col("_upto").cast("double") / F.col("_total").cast("double")).alias("cumulative_share"),
        F.when(before * 100 < F.col("_total") * 80, "A").when(before * 100 < F.col("_total") * 95, "B")
        .otherwise("C").alias("abc_class"))
    return classed.unionByName(earned.where("revenue <= 0").select(
        "*", F.lit(None).cast("long").alias("revenue_rank"),
        F.lit(None).cast("double").alias("cumulative_share"), F.lit("C").alias("abc_class")))


def products_sold_together(tx: DataFrame, min_orders: int = 2) -> DataFrame:
    """Pairs of products found in ``min_orders`` orders or more. An order is the set of
    products sold under one reference.

    Products with fewer orders are left out before pairing. Large orders are cut on
    one side of the pairing, so that no task holds all pairs of one.
    """
    items = out_movements(tx).select(reference_key(F.col("reference_number")).alias("ref"),
                                     "product_id").where("ref <> ''").distinct()
    sizes = items.groupBy("ref").agg(F.count("*").alias("size"))
    orders = sizes.agg(F.count("*")).scalar()
    held = items.groupBy("product_id").agg(F.count("*").alias("held")).where(
        F.col("held") >= min_orders)
    kept = items.join(held, "product_id").join(sizes.where("size > 1"), "ref").withColumn(
        "sides", F.ceil(F.col("size") / SIDE).cast("int"))
    one = kept.select("ref", "product_id", F.pmod(F.hash("product_id"), "sides").alias("side"))
    other = kept.select("ref", F.col("product_id").alias("other_product_id"),
                        F.explode(F.sequence(F.lit(0), F.col("sides") - 1)).alias("side"))
    pairs = one.join(other, ["ref", "side"]).where("product_id < other_product_id").groupBy(
        "product_id", "other_product_id").agg(F.count("*").alias("orders_together")).where(
        F.col("orders_together") >= min_orders)
    n = F.col("orders_together")
    return (pairs.join(held, "product_id")
            .join(held.select(F.col("product_id").alias("other_product_id"),
                              F.col("held").alias("other_held")), "other_product_id")
            .withColumn("orders", orders)
            .select("product_id", "other_product_id", "orders_together", (n / F.col("orders")).alias("support"),
                    (n / F.col("held")).alias("confidence"),
                    (n / F.col("other_held")).alias("other_confidence"),
                    (n / F.col("held") / (F.col("other_held") / F.col("orders"))).alias("lift")))


def month_end_stock_value(history: DataFrame, products: DataFrame, categories: DataFrame,
                          first="2024-01", last="2025-12") -> DataFrame:
    """Stock and its value per category at each month's end, every product counted with
    its latest snapshot until then, however old.

    Products are not repeated for months without news: each snapshot that ends a month
    adds the change since the one before, and the changes are summed up over the months.
    """
    begin, end = date_lit(f"{first}-01"), date_lit(f"{last}-01")
    month = F.greatest(F.trunc("date", "month"), begin).alias("month")
    ends = history.where(F.col("closing_stock").isNotNull() & (F.trunc("date", "month") <= end)).groupBy(
        "product_id", month).agg(F.max_by("closing_stock", F.struct("date", "history_id")).alias("units"))
    before = F.lag("units").over(Window.partitionBy("product_id").orderBy("month"))
    changes = ends.select("product_id", "month", before.isNull().cast("long").alias("products"),
                          (F.col("units") - F.coalesce(before, F.lit(0))).cast("long").alias("units"))
    names = small(categories.select("category_id", "category_name"))
    valued = changes.join(products.select("product_id", "unit_price", F.col("category_id").alias("_c")),
                          "product_id").join(names, F.col("_c") == F.col("category_id"), "left")
    by = ["category_id", "category_name", "month"]
    sums = valued.groupBy(*by).agg(
        F.sum("products").alias("products"), F.sum("units").alias("units"),
        F.sum(F.col("units") * F.col("unit_price")).cast("decimal(31,2)").alias("value"))
    # One row for every category and month, so that quiet months are reported too.
    months = F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month")
    every = sums.select("category_id", "category_name").distinct().select(
        "category_id", "category_name", months, F.lit(0).cast("long").alias("products"),
        F.lit(0).cast("long").alias("units"), F.lit(0).cast("decimal(31,2)").alias("value"))
    upto = Window.partitionBy("category_id", "category_name").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    total = lambda c, t: F.sum(c).over(upto).cast(t)
    return sums.unionByName(every).groupBy(*by).agg(
        *[F.sum(c).alias(c) for c in ("products", "units", "value")]).select(
        F.date_format("month", "yyyy-MM").alias("month"), "category_id",
        F.coalesce("category_name", F.lit("Uncategorized")).alias("category_name"),
        total("products", "long").alias("products_count"), total("units", "long").alias("total_units"),
        total("value", "decimal(31,2)").alias("stock_value")).where("products_count > 0")
