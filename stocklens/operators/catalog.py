"""Stock position and valuation reports over the product catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.text import js_trim
from stocklens.operators.common import small


def with_category(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with its category name; uncategorised ones keep NULL.

    Categories are a fixed-size dimension, broadcast behind a size check.
    """
    cats = categories.select("category_id", "category_name")
    return products.join(small(cats), "category_id", "left")


def active_products(products: DataFrame) -> DataFrame:
    return products.where(F.col("is_active"))


def _status(ok_label: str):
    stock, level = F.col("current_stock"), F.col("reorder_level")
    return (F.when(stock == 0, "out_of_stock")
            .when(stock <= level, "low_stock")
            .otherwise(ok_label))


def inventory_items(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products labelled out_of_stock, low_stock or in_stock."""
    df = with_category(active_products(products), categories)
    return df.select("product_id", "sku", "product_name", "category_name", "current_stock",
                     "reorder_level", "reorder_quantity", "unit_price",
                     _status("in_stock").alias("stock_status"), "updated_at")


def low_stock_items(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Active products at or below reorder level, with the shortage."""
    df = active_products(products).where(F.col("current_stock") <= F.col("reorder_level"))
    df = with_category(df, categories)
    return df.select("product_id", "sku", "product_name", "category_name", "current_stock",
                     "reorder_level", "reorder_quantity", "unit_price",
                     (F.col("reorder_level") - F.col("current_stock")).alias("shortage_quantity"))


def inventory_report(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Valuation report: status and stock value at selling price."""
    df = with_category(active_products(products), categories)
    return df.select("product_id", "sku", "product_name", "category_name", "unit_price",
                     "cost_price", "current_stock", "reorder_level", "reorder_quantity",
                     _status("ok").alias("stock_status"),
                     (F.col("current_stock") * F.col("unit_price")).alias("stock_value"))


def low_stock_report(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Reorder report: units needed and the cost of one reorder quantity."""
    df = active_products(products).where(F.col("current_stock") <= F.col("reorder_level"))
    df = with_category(df, categories)
    cost = F.coalesce(F.col("cost_price"), F.col("unit_price"))
    return df.select(
        "product_id", "sku", "product_name", "category_name", "current_stock", "reorder_level",
        "reorder_quantity",
        (F.col("reorder_level") - F.col("current_stock")).alias("units_needed"),
        (F.col("reorder_quantity") * cost).alias("estimated_reorder_cost"),
        F.when(F.col("current_stock") == 0, "out_of_stock").otherwise("low_stock").alias("status"))


def inventory_summary(products: DataFrame) -> DataFrame:
    """One row over active products: bucket counts, units and value.

    With no active products the bucket counts stay NULL, the totals 0.
    """
    stock, level = F.col("current_stock"), F.col("reorder_level")

    def bucket(cond):
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    return active_products(products).agg(
        F.count(F.lit(1)).alias("total_products"),
        bucket(stock == 0).alias("out_of_stock_items"),
        bucket((stock > 0) & (stock <= level)).alias("low_stock_items"),
        bucket(stock > level).alias("in_stock_items"),
        F.coalesce(F.sum(stock), F.lit(0)).cast("bigint").alias("total_stock_units"),
        F.coalesce(F.sum(stock * F.col("unit_price")), F.lit(0)).cast("decimal(31,2)")
        .alias("total_inventory_value"))


def product_search(products: DataFrame, categories: DataFrame, search: str | None = "steel",
                   category: str | None = None) -> DataFrame:
    """Active products whose name or SKU contains ``search`` (case ignored;
    ``%`` and ``_`` are wildcards), optionally within one named category."""
    df = with_category(active_products(products), categories)
    term = js_trim(F.lit(search or ""))
    pattern = F.concat(F.lit("%"), term, F.lit("%"))
    if (search or "").strip():
        df = df.where(F.ilike(F.col("product_name"), pattern) | F.ilike(F.col("sku"), pattern))
    if category is not None and category.strip():
        df = df.where(F.lower(F.col("category_name")) == F.lower(js_trim(F.lit(category))))
    return df.select("product_id", "sku", "product_name", "category_name", "unit_price",
                     "current_stock", "created_at")


def requested_product_ids(product_requests: DataFrame) -> DataFrame:
    """Distinct ids named by product requests, when they are digit strings."""
    t = js_trim(F.col("product_id"))
    return (product_requests.where(t.rlike(r"^[0-9]+$"))
            .select(t.try_cast("bigint").alias("product_id"))
            .where(F.col("product_id").isNotNull()).distinct())


def product_lookup(products: DataFrame, categories: DataFrame,
                   product_requests: DataFrame) -> DataFrame:
    """Detail of the active products named by pending requests."""
    ids = requested_product_ids(product_requests)
    df = active_products(products).join(ids, "product_id", "left_semi")
    df = with_category(df, categories)
    return df.select("product_id", "sku", "product_name", "description", "category_name",
                     "unit_price", "cost_price", "current_stock", "reorder_level",
                     "unit_of_measure")


def user_directory(users: DataFrame) -> DataFrame:
    """All users, active or not, without phone numbers."""
    return users.select("user_id", "full_name", "email", "role", "is_active", "created_at",
                        "last_login")
