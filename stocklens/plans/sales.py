"""Sales analytics and movement report queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stocklens import DEFAULT_AS_OF
from stocklens.operators import reports as rep
from stocklens.operators import sales as sal
from stocklens.sources.tables import read_table, read_tables


def sales_trends_monthly(spark: SparkSession, root: str) -> DataFrame:
    return sal.sales_trends(read_table(spark, root, "transactions"), "monthly")


def sales_trends_daily(spark: SparkSession, root: str) -> DataFrame:
    return sal.sales_trends(read_table(spark, root, "transactions"), "daily")


def sales_trends_yearly(spark: SparkSession, root: str) -> DataFrame:
    return sal.sales_trends(read_table(spark, root, "transactions"), "yearly")


def _trend_sql(period_expr: str) -> str:
    return f"""
SELECT {period_expr} AS period, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(20,2)) AS total_revenue,
       count(*) AS transactions_count
FROM transactions WHERE transaction_type = 'out' GROUP BY 1
"""


SALES_TRENDS_MONTHLY_SQL = _trend_sql("strftime(transaction_date, '%Y-%m')")
SALES_TRENDS_DAILY_SQL = _trend_sql("CAST(transaction_date AS DATE)")
SALES_TRENDS_YEARLY_SQL = _trend_sql("strftime(transaction_date, '%Y')")


def top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    tx, products = read_tables(spark, root, "transactions", "products")
    return sal.top_selling_products(tx, products, k=5)


TOP_SELLING_PRODUCTS_SQL = """
WITH s AS (
  SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity_sold,
         CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(20,2)) AS revenue
  FROM transactions WHERE transaction_type = 'out' GROUP BY product_id)
SELECT CAST(row_number() OVER (ORDER BY s.quantity_sold DESC, s.product_id DESC) AS INT) AS rank,
       s.product_id, p.sku, p.product_name, s.quantity_sold, s.revenue
FROM s JOIN products p ON s.product_id = p.product_id
ORDER BY s.quantity_sold DESC, s.product_id DESC LIMIT 5
"""


def recent_sales(spark: SparkSession, root: str) -> DataFrame:
    return sal.recent_sales(read_table(spark, root, "transactions"), DEFAULT_AS_OF)


RECENT_SALES_SQL = """
SELECT CAST(COALESCE(sum(total_amount), 0) AS DECIMAL(20,2)) AS recent_sales,
       count(*) AS recent_sales_transactions
FROM transactions
WHERE transaction_type = 'out'
  AND transaction_date >= TIMESTAMPTZ '2026-01-01 00:00:00+00' - INTERVAL 30 DAY
"""


def dashboard(spark: SparkSession, root: str) -> DataFrame:
    products, tx = read_tables(spark, root, "products", "transactions")
    return sal.dashboard(products, tx, DEFAULT_AS_OF)


def category_sales(spark: SparkSession, root: str) -> DataFrame:
    return sal.category_sales(*read_tables(spark, root, "transactions", "products",
                                           "categories"))


def approx_category_sales(spark: SparkSession, root: str) -> DataFrame:
    return sal.approx_category_sales(*read_tables(spark, root, "transactions", "products",
                                                  "categories"))


def approx_top_selling_products(spark: SparkSession, root: str) -> DataFrame:
    return sal.approx_top_selling_products(read_table(spark, root, "transactions"))


def daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return sal.daily_sales(read_table(spark, root, "transactions"))


def daily_demand(spark: SparkSession, root: str) -> DataFrame:
    return sal.daily_demand(read_table(spark, root, "sales_data"))


DAILY_DEMAND_SQL = """
SELECT product_id, sale_date, CAST(sum(quantity_sold) AS BIGINT) AS quantity
FROM sales_data GROUP BY product_id, sale_date
"""


def page_info(spark: SparkSession, root: str) -> DataFrame:
    return rep.page_info(read_table(spark, root, "transactions"), limit=50)


PAGE_INFO_SQL = """
SELECT count(*) AS total, CAST(ceil(count(*) / 50.0) AS BIGINT) AS total_pages,
       CAST(50 AS INT) AS page_limit
FROM transactions
"""


def transaction_report(spark: SparkSession, root: str) -> DataFrame:
    tx, products, users = read_tables(spark, root, "transactions", "products", "users")
    return rep.transaction_report(tx, products, users, movement_type="in")


def transaction_history(spark: SparkSession, root: str) -> DataFrame:
    tx, products, users = read_tables(spark, root, "transactions", "products", "users")
    return rep.transaction_history(tx, products, users, start="2025-01-01", end="2025-12-31")


def transaction_report_page(spark: SparkSession, root: str) -> DataFrame:
    tx, products, users = read_tables(spark, root, "transactions", "products", "users")
    return rep.transaction_report_page(tx, products, users, page=3, limit=50)


TRANSACTION_REPORT_PAGE_SQL = """
WITH r AS (
  SELECT row_number() OVER (ORDER BY t.transaction_date DESC, t.transaction_id DESC) AS row_number,
         t.transaction_id, t.product_id, t.transaction_type, t.quantity, t.total_amount,
         t.transaction_date, u.full_name AS created_by_name
  FROM transactions t JOIN products p ON t.product_id = p.product_id
  LEFT JOIN users u ON t.created_by = u.user_id)
SELECT * FROM r WHERE row_number BETWEEN 101 AND 150
"""


def sales_ledger_gaps(spark: SparkSession, root: str) -> DataFrame:
    return sal.sales_ledger_gaps(*read_tables(spark, root, "sales_data", "transactions"))


SALES_LEDGER_GAPS_SQL = """
WITH d AS (SELECT product_id, sale_date AS day, sum(quantity_sold) AS q FROM sales_data
           GROUP BY 1, 2),
l AS (SELECT product_id, CAST(transaction_date AS DATE) AS day, sum(quantity) AS q
      FROM transactions WHERE transaction_type = 'out' GROUP BY 1, 2)
SELECT COALESCE(d.product_id, l.product_id) AS product_id, COALESCE(d.day, l.day) AS day,
       CAST(COALESCE(d.q, 0) AS BIGINT) AS demand_quantity,
       CAST(COALESCE(l.q, 0) AS BIGINT) AS ledger_quantity,
       CAST(COALESCE(d.q, 0) - COALESCE(l.q, 0) AS BIGINT) AS difference
FROM d FULL OUTER JOIN l ON d.product_id = l.product_id AND d.day = l.day
WHERE COALESCE(d.q, 0) <> COALESCE(l.q, 0)
"""
