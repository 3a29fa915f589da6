"""Stock position, valuation and catalogue lookup queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import catalog as cat
from stocklens.operators import stock as stk
from stocklens.sources.tables import read_table, read_tables


def with_category(spark: SparkSession, root: str) -> DataFrame:
    products, categories = read_tables(spark, root, "products", "categories")
    return cat.with_category(products, categories).select(
        "product_id", "category_id", "category_name", "is_active")


WITH_CATEGORY_SQL = """
SELECT p.product_id, p.category_id, c.category_name, p.is_active
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
"""


def inventory_items(spark: SparkSession, root: str) -> DataFrame:
    return cat.inventory_items(*read_tables(spark, root, "products", "categories"))


def low_stock_items(spark: SparkSession, root: str) -> DataFrame:
    return cat.low_stock_items(*read_tables(spark, root, "products", "categories"))


def inventory_report(spark: SparkSession, root: str) -> DataFrame:
    return cat.inventory_report(*read_tables(spark, root, "products", "categories"))


def low_stock_report(spark: SparkSession, root: str) -> DataFrame:
    return cat.low_stock_report(*read_tables(spark, root, "products", "categories"))


def inventory_summary(spark: SparkSession, root: str) -> DataFrame:
    return cat.inventory_summary(read_table(spark, root, "products"))


def product_search(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_search(*read_tables(spark, root, "products", "categories"),
                              search="steel", category=None)


PRODUCT_SEARCH_SQL = """
SELECT p.product_id, p.sku, p.product_name, c.category_name, p.unit_price, p.current_stock,
       p.created_at
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
WHERE p.is_active AND (p.product_name ILIKE '%steel%' OR p.sku ILIKE '%steel%')
"""


def product_lookup(spark: SparkSession, root: str) -> DataFrame:
    return cat.product_lookup(*read_tables(spark, root, "products", "categories",
                                           "product_requests"))


PRODUCT_LOOKUP_SQL = r"""
WITH ids AS (
  SELECT DISTINCT CAST(regexp_replace(product_id, '^\s+|\s+$', '', 'g') AS BIGINT) AS product_id
  FROM product_requests
  WHERE regexp_matches(regexp_replace(product_id, '^\s+|\s+$', '', 'g'), '^[0-9]+$'))
SELECT p.product_id, p.sku, p.product_name, p.description, c.category_name, p.unit_price,
       p.cost_price, p.current_stock, p.reorder_level, p.unit_of_measure
FROM products p LEFT JOIN categories c ON p.category_id = c.category_id
WHERE p.is_active AND p.product_id IN (SELECT product_id FROM ids)
"""


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    return cat.user_directory(read_table(spark, root, "users"))


USER_DIRECTORY_SQL = """
SELECT user_id, full_name, email, role, is_active, created_at, last_login FROM users
"""


def stock_history_range(spark: SparkSession, root: str) -> DataFrame:
    history, products = read_tables(spark, root, "stock_history", "products")
    return stk.stock_history_range(history, products, "2025-01-01", "2025-12-31")


STOCK_HISTORY_RANGE_SQL = """
SELECT h.history_id, h.product_id, p.sku, p.product_name, h.date, h.opening_stock, h.stock_in,
       h.stock_out, h.closing_stock
FROM stock_history h JOIN products p ON h.product_id = p.product_id
WHERE h.date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return stk.stock_reconciliation(*read_tables(spark, root, "products", "stock_history"))


STOCK_RECONCILIATION_SQL = """
WITH last AS (
  SELECT product_id, max(date) AS last_date,
         arg_max_null(closing_stock, (date, history_id)) AS last_closing_stock
  FROM stock_history GROUP BY product_id)
SELECT p.product_id, p.current_stock, l.last_date, l.last_closing_stock,
       CAST(p.current_stock AS BIGINT) - l.last_closing_stock AS difference,
       (CAST(p.current_stock AS BIGINT) - l.last_closing_stock) = 0 AS matches
FROM products p JOIN last l ON p.product_id = l.product_id
"""


def stock_history_breaks(spark: SparkSession, root: str) -> DataFrame:
    return stk.stock_history_breaks(read_table(spark, root, "stock_history"))


STOCK_HISTORY_BREAKS_SQL = """
WITH h AS (
  SELECT *, lag(closing_stock) OVER (PARTITION BY product_id ORDER BY date) AS prev_closing,
         row_number() OVER (PARTITION BY product_id ORDER BY date) AS rn
  FROM stock_history)
SELECT product_id, date, 'missing_opening' AS "check", CAST(NULL AS BIGINT) AS expected,
       CAST(NULL AS BIGINT) AS actual
FROM h WHERE opening_stock IS NULL
UNION ALL
SELECT product_id, date, 'balance', CAST(opening_stock AS BIGINT) + stock_in - stock_out,
       closing_stock
FROM h WHERE opening_stock IS NOT NULL
  AND closing_stock <> CAST(opening_stock AS BIGINT) + stock_in - stock_out
UNION ALL
SELECT product_id, date, 'chain', prev_closing, opening_stock
FROM h WHERE opening_stock IS NOT NULL AND rn > 1 AND opening_stock <> prev_closing
"""


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    return stk.stockout_days(read_table(spark, root, "stock_history"))


STOCKOUT_DAYS_SQL = """
SELECT product_id, strftime(date, '%Y-%m') AS month, count(*) AS snapshot_days,
       count(CASE WHEN closing_stock <= 0 THEN 1 END) AS stockout_days
FROM stock_history GROUP BY 1, 2
"""
