"""Sales analytics over stock-out movements of the ledger.

Every aggregate here is planned as a partial (map-side) plus final hash
aggregate, so a product holding a large share of the ledger contributes one
row per map task to the shuffle rather than all of its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.catalog import active_products
from stocklens.operators.common import day_range, materialize, ship_by_value, small, ts_lit

_PERIODS = {
    "daily": lambda ts: F.to_date(ts),
    "monthly": lambda ts: F.date_format(ts, "yyyy-MM"),
    "yearly": lambda ts: F.date_format(ts, "yyyy"),
}


def out_movements(tx: DataFrame, start=None, end=None) -> DataFrame:
    """Stock-out movements, optionally within inclusive UTC day bounds."""
    return tx.where((F.col("transaction_type") == "out")
                    & day_range(F.col("transaction_date"), start, end))


def money_total(col: str = "total_amount") -> F.Column:
    """Sum of a money column with NULLs skipped and 0 when all are NULL."""
    return F.coalesce(F.sum(col), F.lit(0)).cast("decimal(20,2)")


def sales_trends(tx: DataFrame, period: str = "monthly", start=None, end=None) -> DataFrame:
    """Quantity, revenue and count of stock-out movements per period."""
    if period not in _PERIODS:
        raise ValueError(f"period must be one of {sorted(_PERIODS)}, got {period!r}")
    key = _PERIODS[period](F.col("transaction_date"))
    return (out_movements(tx, start, end)
            .groupBy(key.alias("period"))
            .agg(F.sum("quantity").cast("bigint").alias("total_quantity"),
                 money_total().alias("total_revenue"),
                 F.count(F.lit(1)).alias("transactions_count")))


def product_sales(tx: DataFrame) -> DataFrame:
    """All-time stock-out quantity, revenue and count per product."""
    return (out_movements(tx).groupBy("product_id")
            .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"),
                 money_total().alias("revenue"),
                 F.count(F.lit(1)).alias("transaction_count")))


def top_selling_products(tx: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` products by stock-out quantity; ties go to the larger id.

    Aggregates per product before joining, and takes the top k with a
    bounded per-task heap (TakeOrderedAndProject), never a global sort.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    per_product = product_sales(tx).join(products.select("product_id", "sku", "product_name"),
                                          "product_id")
    top = per_product.orderBy(F.desc("quantity_sold"), F.desc("product_id")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc("quantity_sold"), F.desc("product_id")))
    return top.select(rank.cast("int").alias("rank"), "product_id", "sku", "product_name",
                      "quantity_sold", "revenue")


def recent_sales(tx: DataFrame, as_of) -> DataFrame:
    """Value and count of stock-out movements since ``as_of`` minus 30 days."""
    since = ts_lit(as_of) - F.expr("INTERVAL 30 DAYS")
    return (tx.where((F.col("transaction_type") == "out") & (F.col("transaction_date") >= since))
            .agg(money_total().alias("recent_sales"),
                 F.count(F.lit(1)).alias("recent_sales_transactions")))


def dashboard(products: DataFrame, tx: DataFrame, as_of) -> DataFrame:
    """One-row dashboard of catalogue size, stock value and recent sales.

    The stock aggregate carries the recent-sales aggregate as a scalar
    subquery; counts are 0, never NULL.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")

    def count_if(cond):
        return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")

    stock_part = active_products(products).agg(
        F.count(F.lit(1)).alias("total_products"),
        F.coalesce(F.sum(stock * F.col("unit_price")), F.lit(0)).cast("decimal(31,2)")
        .alias("total_stock_value"),
        count_if((stock > 0) & (stock <= level)).alias("low_stock_items"),
        count_if(stock == 0).alias("out_of_stock_items"))
    recent = recent_sales(tx, as_of).select(F.struct("*").alias("s")).scalar()
    return stock_part.select("*", recent.alias("_r")).select(
        "total_products", "total_stock_value", "low_stock_items", "out_of_stock_items",
        "_r.recent_sales", "_r.recent_sales_transactions")


def category_sales(tx: DataFrame, products: DataFrame, categories: DataFrame, start=None,
                   end=None) -> DataFrame:
    """Per category: distinct products sold, quantity, revenue, movements.

    Movements are aggregated per product first (one row per product goes
    into the join), so the distinct product count is a plain count.
    """
    per_product = (out_movements(tx, start, end).groupBy("product_id")
                   .agg(F.sum("quantity").alias("q"), F.sum("total_amount").alias("r"),
                        F.count(F.lit(1)).alias("n")))
    cats = small(categories.select("category_id", "category_name"))
    joined = (per_product.join(products.select("product_id", "category_id"), "product_id")
              .join(cats, "category_id", "left"))
    name = F.coalesce(F.col("category_name"), F.lit("Uncategorized"))
    return (joined.groupBy(name.alias("category_name"))
            .agg(F.count(F.lit(1)).alias("products_count"),
                 F.sum("q").cast("bigint").alias("total_quantity_sold"),
                 F.coalesce(F.sum("r"), F.lit(0)).cast("decimal(20,2)").alias("total_revenue"),
                 F.sum("n").cast("bigint").alias("transaction_count")))


def approx_category_sales(tx: DataFrame, products: DataFrame, categories: DataFrame,
                          lg_k: int = 14) -> DataFrame:
    """Category sales with the distinct product count from an HLL sketch.

    The sketch is built in one pass over the joined movements and merged
    across tasks, so no per-product shuffle is needed. Sketches in their
    sparse modes count small groups exactly; the estimate is capped by the
    group's movement count.
    """
    cats = small(categories.select("category_id", "category_name"))
    joined = (out_movements(tx).select("product_id", "quantity", "total_amount")
              .join(products.select("product_id", "category_id"), "product_id")
              .join(cats, "category_id", "left"))
    name = F.coalesce(F.col("category_name"), F.lit("Uncategorized"))
    agg = (joined.groupBy(name.alias("category_name"))
           .agg(F.hll_sketch_agg("product_id", lg_k).alias("sketch"),
                F.sum("quantity").cast("bigint").alias("total_quantity_sold"),
                F.coalesce(F.sum("total_amount"), F.lit(0)).cast("decimal(20,2)")
                .alias("total_revenue"),
                F.count(F.lit(1)).alias("transaction_count")))
    estimate = F.least(F.hll_sketch_estimate("sketch"), F.col("transaction_count"))
    return agg.select("category_name", estimate.cast("bigint").alias("products_count"),
                      "total_quantity_sold", "total_revenue", "transaction_count")


def _heavy_hitter_summary(capacity: int):
    """Per-partition weighted Misra-Gries summary over (product_id, quantity).

    Keeps at most ``capacity`` counters; each reduction subtracts the
    (capacity+1)-th largest count, so every kept count is a lower bound of
    the true partition count and at most ``partition_total / (capacity+1)``
    below it. Emits the counters and the partition's total quantity.
    """
    import pandas as pd

    def summarise(batches):
        counts = pd.Series(dtype="int64")
        total = 0
        for pdf in batches:
            if pdf.empty:
                continue
            total += int(pdf["quantity"].sum())
            part = pdf.groupby("product_id")["quantity"].sum()
            counts = part if counts.empty else counts.add(part, fill_value=0)
            if len(counts) > 4 * capacity:
                counts = counts.sort_values(ascending=False)
                cut = counts.iloc[capacity]
                counts = counts.iloc[:capacity] - cut
                counts = counts[counts > 0]
        if len(counts) > capacity:
            counts = counts.sort_values(ascending=False)
            cut = counts.iloc[capacity]
            counts = counts.iloc[:capacity] - cut
            counts = counts[counts > 0]
        out = pd.DataFrame({"product_id": counts.index.astype("int64"),
                            "count": counts.values.astype("int64"),
                            "total": 0})
        yield pd.concat([out, pd.DataFrame({"product_id": [-1], "count": [0],
                                            "total": [total]})], ignore_index=True)

    return summarise


def approx_top_selling_products(tx: DataFrame, capacity: int = 400,
                                report_share: float = 0.0075) -> DataFrame:
    """Heavy sellers by share of all stock-out quantity, in one pass.

    Each task keeps a bounded summary; summaries are merged by summing.
    The merged count of a product is at most ``Q / (capacity + 1)`` below its
    true quantity (0.25% of Q for the default capacity) and never above it.
    Products are reported when the estimate reaches ``report_share`` of Q,
    which keeps every product at 1% or more and none under 0.5%.
    """
    rows = out_movements(tx).select(F.col("product_id").cast("long"),
                                    F.col("quantity").cast("long"))
    summary = rows.mapInPandas(_heavy_hitter_summary(capacity),
                               "product_id long, count long, total long")
    # Written once, as both the products and the total are read from it.
    merged = materialize(summary.groupBy("product_id").agg(F.sum("count").alias("est"),
                                                           F.sum("total").alias("total")))
    total = merged.where(F.col("product_id") == -1).agg(F.sum("total")).scalar()
    joined = merged.where(F.col("product_id") != -1).withColumn("q_total", total)
    return (joined.where((F.col("q_total") > 0)
                         & (F.col("est") >= F.col("q_total") * F.lit(report_share)))
            .select("product_id", F.col("est").cast("bigint").alias("quantity_sold"),
                    (F.col("est") / F.col("q_total")).alias("share")))


def daily_sales(tx: DataFrame) -> DataFrame:
    """Daily demand table (quantity and revenue per product and UTC day)
    derived from stock-out movements. ``sales_id`` is built from the key, so
    it is unique and needs no global numbering."""
    day = F.to_date("transaction_date")
    agg = (out_movements(tx).groupBy("product_id", day.alias("sale_date"))
           .agg(F.sum("quantity").cast("bigint").alias("quantity_sold"),
                F.sum("total_amount").cast("decimal(20,2)").alias("revenue")))
    sales_id = (F.col("product_id") * F.lit(1_000_000)
                + F.datediff("sale_date", F.lit("1970-01-01").cast("date")) + F.lit(500_000))
    return agg.select("product_id", "sale_date", "quantity_sold", "revenue",
                      sales_id.cast("bigint").alias("sales_id"))


def daily_demand(sales_data: DataFrame) -> DataFrame:
    """Total quantity sold per product and sale date, every row counted."""
    return (sales_data.groupBy("product_id", "sale_date")
            .agg(F.sum("quantity_sold").cast("bigint").alias("quantity")))


ship_by_value(__name__)


def sales_ledger_gaps(sales_data: DataFrame, tx: DataFrame) -> DataFrame:
    """Per product and day where the daily demand table and the ledger's
    stock-out movements disagree on the quantity sold.

    Both sides are aggregated per (product, day) before a full outer join
    on that key, so the join sees one row per key and side.
    """
    demand = (sales_data.groupBy("product_id", F.col("sale_date").alias("day"))
              .agg(F.sum("quantity_sold").cast("bigint").alias("demand_quantity")))
    ledger = (out_movements(tx).groupBy("product_id", F.to_date("transaction_date").alias("day"))
              .agg(F.sum("quantity").cast("bigint").alias("ledger_quantity")))
    j = demand.join(ledger, ["product_id", "day"], "full_outer")
    d = F.coalesce("demand_quantity", F.lit(0))
    led = F.coalesce("ledger_quantity", F.lit(0))
    return (j.where(d != led)
            .select("product_id", "day", d.cast("bigint").alias("demand_quantity"),
                    led.cast("bigint").alias("ledger_quantity"),
                    (d - led).cast("bigint").alias("difference")))
