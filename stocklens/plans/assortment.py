"""Queries on what the catalogue earns and holds, and pages of its lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import alerts as al
from stocklens.operators import assortment as ass
from stocklens.operators import catalog as cat
from stocklens.operators import reports as rep
from stocklens.operators.common import day_range
from stocklens.operators.paging import page_of
from stocklens.operators.stock import product_stock_history as history_of
from stocklens.sources.tables import read_table, read_tables


def abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return ass.abc_classes(*read_tables(spark, root, "transactions", "products"))


ABC_CLASSES_SQL = """
WITH r AS (
  SELECT p.product_id, CAST(coalesce(sum(t.total_amount), 0) AS DECIMAL(20,2)) AS revenue
  FROM products p LEFT JOIN transactions t ON t.product_id = p.product_id
    AND t.transaction_type = 'out' AND t.transaction_date >= '2025-01-01'
    AND t.transaction_date < '2026-01-01'
  WHERE p.is_active GROUP BY p.product_id),
k AS (
  SELECT *, row_number() OVER w AS revenue_rank, sum(revenue) OVER w AS upto,
         sum(revenue) OVER () AS total
  FROM r WHERE revenue > 0 WINDOW w AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, revenue_rank, CAST(upto AS DOUBLE) / CAST(total AS DOUBLE),
       CASE WHEN (upto - revenue) * 100 < total * 80 THEN 'A'
            WHEN (upto - revenue) * 100 < total * 95 THEN 'B' ELSE 'C' END
FROM k UNION ALL SELECT product_id, revenue, NULL, NULL, 'C' FROM r WHERE revenue <= 0
"""


def products_sold_together(spark: SparkSession, root: str) -> DataFrame:
    return ass.products_sold_together(read_table(spark, root, "transactions"))


PRODUCTS_SOLD_TOGETHER_SQL = r"""
WITH i AS (
  SELECT DISTINCT lower(regexp_replace(reference_number, '^\s+|\s+$', '', 'g')) AS ref, product_id
  FROM transactions WHERE transaction_type = 'out' AND trim(reference_number) <> ''),
h AS (SELECT product_id, count(*) AS held FROM i GROUP BY product_id),
n AS (SELECT count(DISTINCT ref) AS orders FROM i),
p AS (SELECT a.product_id, b.product_id AS other, count(*) AS together
      FROM i a JOIN i b ON a.ref = b.ref AND a.product_id < b.product_id
      GROUP BY a.product_id, b.product_id HAVING count(*) >= 2)
SELECT p.product_id, other, together, together / orders, together / a.held, together / b.held,
       (together / a.held) / (b.held / orders)
FROM p JOIN h a ON a.product_id = p.product_id JOIN h b ON b.product_id = other CROSS JOIN n
"""


def month_end_stock_value(spark: SparkSession, root: str) -> DataFrame:
    return ass.month_end_stock_value(*read_tables(spark, root, "stock_history", "products",
                                                  "categories"))


MONTH_END_STOCK_VALUE_SQL = """
WITH s AS (
  SELECT h.product_id, h.date, h.history_id, h.closing_stock, p.unit_price, c.category_id,
         coalesce(c.category_name, 'Uncategorized') AS category_name
  FROM stock_history h JOIN products p ON p.product_id = h.product_id
  LEFT JOIN categories c ON c.category_id = p.category_id WHERE h.closing_stock IS NOT NULL),
m AS (SELECT range AS month FROM range(DATE '2024-01-01', DATE '2026-01-01', INTERVAL 1 MONTH)),
l AS (SELECT *, row_number() OVER (PARTITION BY month, product_id
                                   ORDER BY date DESC, history_id DESC) AS n
      FROM m JOIN s ON s.date < m.month + INTERVAL 1 MONTH)
SELECT strftime(month, '%Y-%m'), category_id, category_name, count(*), sum(closing_stock),
       sum(closing_stock * unit_price)
FROM l WHERE n = 1 GROUP BY ALL
"""


def product_list_page(spark: SparkSession, root: str, search: str | None = "steel",
                      category: str | None = None, page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the active products that a search finds, newest first."""
    found = cat.product_search(*read_tables(spark, root, "products", "categories"), search, category)
    return page_of(found, "created_at", "product_id", page, limit).select(
        "row_number", "product_id", "sku", "product_name", "category_name", "unit_price",
        "current_stock", "created_at", "total", "total_pages")


def alert_list_page(spark: SparkSession, root: str, page: int = 1, limit: int = 20,
                    **filters) -> DataFrame:
    """One page of the alert list, newest first; ``filters`` as for the whole list."""
    feed = al.alert_feed(*read_tables(spark, root, "alerts", "products", "users"), **filters)
    return page_of(feed, "created_at", "alert_id", max(1, page), max(1, min(100, limit))).select(
        "row_number", "alert_id", "product_name", "alert_type", "severity", "message", "created_at",
        "resolved_by_name", "total", "total_pages")


def movement_list_page(spark: SparkSession, root: str, product_id: int | None = None,
                       movement_type: str | None = None, start="2025-01-01", end="2025-12-31",
                       page: int = 1, limit: int = 20) -> DataFrame:
    """One page of the movement history, newest first. Movements of unknown products
    are counted in the total but not listed."""
    tx, products, users = read_tables(spark, root, "transactions", "products", "users")
    chosen = rep.chosen_movements(tx, product_id, movement_type).where(
        day_range(F.col("transaction_date"), start, end))
    listed = chosen.join(products.select("product_id"), "product_id", "left_semi")
    shown = page_of(listed, "transaction_date", "transaction_id", page, limit, total=chosen.count())
    return rep.with_names(shown, products, users).select(
        "row_number", "transaction_id", "product_id", "product_name", "transaction_type", "quantity",
        "total_amount", "transaction_date", "created_by_name", "total", "total_pages")


def product_stock_history(spark: SparkSession, root: str) -> DataFrame:
    """Stock history of the products that have open alerts."""
    history, products, alerts = read_tables(spark, root, "stock_history", "products", "alerts")
    return history_of(history, products, alerts.where("not is_resolved").select("product_id"))


PRODUCT_STOCK_HISTORY_SQL = """
SELECT p.product_id, p.sku, p.product_name, p.current_stock, p.reorder_level, h.history_id, h.date,
       h.opening_stock, h.stock_in, h.stock_out, h.closing_stock
FROM products p LEFT JOIN stock_history h ON h.product_id = p.product_id
WHERE p.product_id IN (SELECT product_id FROM alerts WHERE NOT is_resolved)
"""
