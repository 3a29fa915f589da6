"""Stock and sales reports on a few made-up rows, with results worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest

from stocklens.operators import catalog as cat
from stocklens.operators import reports as rep
from stocklens.operators import sales as sal

DAY = dt.datetime(2025, 12, 20, 9)
OLD = dt.datetime(2025, 10, 1, 9)


@pytest.fixture(scope="module")
def tables(spark):
    products = spark.createDataFrame(
        [(1, "A", "Bolt", 1, D("2.00"), D("1.50"), 0, 5, 10, True, DAY),
         (2, "B", "Nut", 1, D("3.00"), None, 5, 5, 20, True, DAY),
         (3, "C", "Saw", None, D("10.00"), D("7.00"), 6, 5, 2, True, DAY),
         (4, "D", "Old", 1, D("9.00"), None, 1, 5, 2, False, DAY)],
        "product_id long, sku string, product_name string, category_id long, "
        "unit_price decimal(10,2), cost_price decimal(10,2), current_stock int, "
        "reorder_level int, reorder_quantity int, is_active boolean, updated_at timestamp")
    categories = spark.createDataFrame([(1, "Parts")], "category_id long, category_name string")
    users = spark.createDataFrame([(9, "Ann")], "user_id long, full_name string")
    tx = spark.createDataFrame(
        [(1, 1, "out", 2, D("2.00"), D("4.00"), "r", None, DAY, 9),
         (2, 1, "out", 1, None, None, None, None, OLD, None),
         (3, 3, "out", 1, D("10.00"), D("10.00"), None, None, DAY, 9),
         (4, 2, "in", 7, D("1.00"), D("7.00"), None, None, DAY, 8),
         (5, 4, "out", 1, D("9.00"), D("9.00"), None, None, DAY, 9)],
        "transaction_id long, product_id long, transaction_type string, quantity int, "
        "unit_price decimal(10,2), total_amount decimal(10,2), reference_number string, "
        "notes string, transaction_date timestamp, created_by long")
    return products, categories, users, tx


def _by(df, key, *columns):
    return {r[key]: tuple(r[c] for c in columns) for r in df.collect()}


def test_stock_reports(tables):
    products, categories, _, _ = tables
    assert _by(cat.inventory_items(products, categories), "product_id", "stock_status",
               "category_name") == {1: ("out_of_stock", "Parts"), 2: ("low_stock", "Parts"),
                                    3: ("in_stock", None)}
    assert _by(cat.inventory_report(products, categories), "product_id", "stock_status",
               "stock_value") == {1: ("out_of_stock", 0), 2: ("low_stock", 15), 3: ("ok", 60)}
    # Without a cost price, a reorder is valued at the selling price.
    assert _by(cat.low_stock_report(products, categories), "product_id", "units_needed",
               "estimated_reorder_cost", "status") == {1: (5, 15, "out_of_stock"),
                                                       2: (0, 60, "low_stock")}
    assert tuple(cat.inventory_summary(products).first()) == (3, 1, 1, 1, 11, 75)


def test_sales_reports(tables):
    products, categories, users, tx = tables
    assert _by(sal.category_sales(tx, products, categories), "category_name", "products_count",
               "total_quantity_sold", "total_revenue", "transaction_count") == {
        "Parts": (2, 4, 13, 3), "Uncategorized": (1, 1, 10, 1)}
    assert tuple(sal.dashboard(products, tx, "2026-01-01 00:00:00").first()) == (3, 75, 1, 1, 23, 3)
    assert _by(rep.transaction_history(tx, products, users, movement_type="out", product_id=1),
               "transaction_id", "sku", "created_by_name") == {1: ("A", "Ann"), 2: ("A", None)}
    assert _by(rep.transaction_report(tx, products, users), "transaction_id", "product_name",
               "created_by_name") == {4: ("Nut", None)}


def test_low_stock_items_count_the_units_missing(tables):
    products, categories, _, _ = tables
    got = sorted(cat.low_stock_items(products, categories).collect())
    assert [(r.sku, r.category_name, r.shortage_quantity) for r in got] == [
        ("A", "Parts", 5), ("B", "Parts", 0)]
