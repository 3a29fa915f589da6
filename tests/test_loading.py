"""Loading tables that name their parents, and the model of the whole catalogue.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from stocklens.operators import demand_model
from stocklens.operators.ranking import in_order
from stocklens.session import run_folder

DAY = dt.date(2025, 1, 1)


def named_tables(spark):
    return {
        "categories": spark.createDataFrame([("Tools",), ("Toys",), ("toys",)], "category_name string"),
        "products": spark.createDataFrame(
            [("A", "Tools"), ("B", "Toys"), ("C", None), ("D", "Tools"), ("d", "Tools")],
            "sku string, category_name string").selectExpr("*", "'x' as product_name", "1.5 as unit_price"),
        "transactions": spark.createDataFrame(
            [("A", 2), ("A", 2), ("B", 5), ("D", 1), ("Z", 1), (None, 1)], "sku string, quantity int")
        .selectExpr("*", "'in' as transaction_type", "timestamp'2025-01-01' as transaction_date"),
        "sales_data": spark.createDataFrame(
            [("A", DAY, 3), ("A", DAY, -1), ("Z", DAY, 1)], "sku string, sale_date date, quantity_sold int"),
        "alerts": spark.createDataFrame([("B",), ("Z",), (None,)], "sku string").selectExpr(
            "*", "'low_stock' as alert_type", "'m' as message", "timestamp'2025-01-01' as created_at"),
    }


def test_one_model_forecasts_products_without_sales(spark):
    products = spark.range(1, 42).selectExpr(
        "id as product_id", "id % 2 as category_id", "id <> 40 as is_active")
    sales = spark.range(1, 40).selectExpr(
        "id as product_id", "explode(sequence(date'2024-01-01', date'2025-06-30')) as sale_date",
        "cast(1 + id % 3 as int) as quantity_sold")
    model = demand_model.learn(products, sales, "2025-01-01", 30)
    path = run_folder(spark, "test-model")
    model.write().save(path)
    saved = PipelineModel.load(path)
    predict = lambda known: {r.product_id: r.predicted_units for r in demand_model.predict(
        saved, products, known, "2025-01-01", 30).collect()}
    got = predict(sales)
    assert got == predict(sales.where("sale_date < '2025-01-01'"))
    assert set(got) == {*range(1, 40), 41}
    assert all(got[i] == pytest.approx(30 * (1 + i % 3), rel=0.1) for i in range(1, 40))
    assert got[41] >= 0


def test_nothing_to_learn_from_is_an_error(spark):
    products = spark.range(2).selectExpr("id as product_id", "id as category_id", "true as is_active")
    sales = spark.createDataFrame([], "product_id long, sale_date date, quantity_sold int")
    with pytest.raises(ValueError, match="no sales"):
        demand_model.learn(products, sales, "2025-01-01", 30)


def test_positions_need_no_second_shuffle(spark):
    """Rows are moved once, when they are put in order; positions are then
    counted in place."""
    rows = spark.range(0, 3000, 1, 7).selectExpr("id", "(id * 7919) % 3001 AS place")
    numbered = in_order(rows, [F.col("place"), F.col("id")])
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1  # of the ranges' row counts alone
    got = [r.id for r in numbered.orderBy("position").collect()]
    assert got == [r.id for r in rows.orderBy("place", "id").collect()]
    assert sorted(r.position for r in numbered.collect()) == list(range(1, 3001))
