"""Movement reports with product and creator names, and paging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.operators.common import day_range, small
from stocklens.schemas import MOVEMENT_TYPES

_TX_COLS = ["transaction_id", "product_id", "sku", "product_name", "transaction_type",
            "quantity", "unit_price", "total_amount", "reference_number", "notes",
            "transaction_date"]


def with_names(tx: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Movements of existing products with sku, name and creator name.

    Users are a fixed-size dimension and broadcast behind a size check;
    products are joined on the key and left to the planner.
    """
    names = small(users.select(F.col("user_id").alias("created_by"),
                               F.col("full_name").alias("created_by_name")))
    return (tx.join(products.select("product_id", "sku", "product_name"), "product_id")
            .join(names, "created_by", "left"))


def chosen_movements(tx: DataFrame, product_id=None, movement_type: str | None = None) -> DataFrame:
    """Movements of one product or type, if given; an unknown type is an error."""
    if movement_type is not None:
        t = movement_type.strip().lower()
        if t not in MOVEMENT_TYPES:
            raise ValueError(f"transaction type must be one of {MOVEMENT_TYPES}")
        tx = tx.where(F.col("transaction_type") == t)
    return tx if product_id is None else tx.where(F.col("product_id") == int(product_id))


def transaction_history(tx: DataFrame, products: DataFrame, users: DataFrame, product_id=None,
                        movement_type: str | None = None, start=None, end=None) -> DataFrame:
    """Filtered movement history; an unknown type is an error."""
    chosen = chosen_movements(tx, product_id, movement_type).where(
        day_range(F.col("transaction_date"), start, end))
    return with_names(chosen, products, users).select(*_TX_COLS, "created_by", "created_by_name")


def transaction_report(tx: DataFrame, products: DataFrame, users: DataFrame,
                       movement_type: str | None = "in", start=None, end=None) -> DataFrame:
    """Movement report over all products; an unknown type means no filter."""
    cond = day_range(F.col("transaction_date"), start, end)
    if movement_type in MOVEMENT_TYPES:
        cond = cond & (F.col("transaction_type") == movement_type)
    return with_names(tx.where(cond), products, users).select(*_TX_COLS, "created_by_name")


def clamp_limit(limit, default: int = 50, high: int = 200) -> int:
    try:
        value = int(limit)
    except (TypeError, ValueError):
        value = default
    return max(1, min(high, value))


def transaction_report_page(tx: DataFrame, products: DataFrame, users: DataFrame, page=3,
                            limit=50) -> DataFrame:
    """One page of the unfiltered report, newest first, id as tie-break.

    ``orderBy().offset().limit()`` plans as a bounded top-k per task, so a
    page costs offset + limit rows per task, not a global sort.
    """
    size = clamp_limit(limit)
    try:
        page_no = max(1, int(page))
    except (TypeError, ValueError):
        page_no = 1
    skip = (page_no - 1) * size
    order = [F.desc("transaction_date"), F.desc("transaction_id")]
    # Only the page's own rows get names; the others need to have a product.
    rows = (tx.join(products.select("product_id"), "product_id", "left_semi")
            .orderBy(*order).offset(skip).limit(size))
    position = F.row_number().over(Window.orderBy(*order)) + F.lit(skip)
    names = small(users.select(F.col("user_id").alias("created_by"),
                               F.col("full_name").alias("created_by_name")))
    return rows.withColumn("row_number", position.cast("bigint")).join(names, "created_by", "left").select(
        "row_number", "transaction_id", "product_id", "transaction_type", "quantity",
        "total_amount", "transaction_date", "created_by_name")


def page_info(tx: DataFrame, limit=50) -> DataFrame:
    """Row count of the unfiltered report and the number of pages."""
    size = clamp_limit(limit)
    total = F.count(F.lit(1))
    return tx.agg(total.alias("total"),
                  F.ceil(total / F.lit(float(size))).cast("bigint").alias("total_pages"),
                  F.lit(size).cast("int").alias("page_limit"))
