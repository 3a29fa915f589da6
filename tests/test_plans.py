"""Plan shape: filters reach the scan, columns are pruned, Python runs
only where the operator needs it."""

from __future__ import annotations

from stocklens.operators import sales as sal
from stocklens.plans import forecasting, inventory, sales
from stocklens.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_bounds_and_type_reach_the_scan(spark, small_root):
    (tx,) = read_tables(spark, small_root, "transactions")
    plan = _plan(sal.sales_trends(tx, "monthly", "2025-01-01", "2025-06-30"))
    assert "PushedFilters" in plan and "transaction_date" in plan.split("PushedFilters")[1]
    assert "EqualTo(transaction_type,out)" in plan
    assert "notes" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_no_python_in_relational_queries(spark, small_root):
    for fn in (forecasting.forecast_summary, inventory.inventory_report, sales.category_sales,
               sales.dashboard, sales.top_selling_products):
        plan = _plan(fn(spark, small_root))
        assert "Python" not in plan and "ArrowEval" not in plan, fn.__name__


def test_dimensions_are_broadcast(spark, small_root):
    plan = _plan(inventory.inventory_items(spark, small_root))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_scalar_subqueries_instead_of_cross_joins(spark, small_root):
    for fn in (sales.dashboard, forecasting.forecast_summary):
        plan = _plan(fn(spark, small_root))
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
