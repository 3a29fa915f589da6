"""Forecast, stockout risk and risk policy."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from stocklens.functions.rounding import r2, two_decimal_text
from stocklens.operators import forecast as fc
from stocklens.operators.alerts import predicted_stockout_alerts
from tests.plain_forecast import forecast as plain_forecast
from tests.plain_forecast import r2 as plain_r2

AS_OF = dt.date(2026, 1, 1)


def _tables(spark, series_by_product, stock_by_product):
    products = spark.createDataFrame(
        [(pid, f"SKU-{pid}", f"Product {pid}", stock, 10, True)
         for pid, stock in stock_by_product.items()],
        "product_id long, sku string, product_name string, current_stock int, "
        "reorder_level int, is_active boolean")
    rows, sid = [], 1
    for pid, series in series_by_product.items():
        start = AS_OF - dt.timedelta(days=len(series))
        for i, q in enumerate(series):
            rows.append((sid, pid, start + dt.timedelta(days=i), q))
            sid += 1
    sales = spark.createDataFrame(rows or [(0, -1, AS_OF, 0)],
                                  "sales_id long, product_id long, sale_date date, "
                                  "quantity_sold int")
    return products, sales


# Worked cases: series, horizon, stock and the expected summary values
# (average, accuracy, day-1 prediction and band, total, days of cover,
# stockout date offset, alert severity).
CASES = [
    ([4, 5, 6, 5, 7, 6, 8], 15, 100, 5.86, 92.45, (5.86, 4.74, 6.98), 87.9, 17.06, None, None),
    ([2, 3], 7, 20, 2.5, 92.6, (2.5, 1.5, 3.5), 17.5, 8.0, None, None),
    ([4, 5], 15, 20, 4.5, 93.67, (4.5, 3.5, 5.5), 67.5, 4.44, 5, "critical"),
    ([2, 3], 7, 10, 2.5, 92.6, (2.5, 1.5, 3.5), 17.5, 4.0, 4, "critical"),
    ([], 7, 0, 0.0, 83.0, (0.0, 0.0, 1.0), 0.0, None, None, None),
    ([2] * 7 + [9] * 7, 7, 26, 9.0, 90.33, (10.0, 8.01, 11.99), 91.0, 2.0, 2, "critical"),
    ([20] * 7 + [6] * 7, 15, 5, 6.0, 81.0, (4.0, 3.0, 5.0), 6.0, 12.5, 13, "high"),
    ([100] + [1] * 14, 30, 20, 1.0, 55.0, (1.0, 0.0, 2.41), 30.0, 20.0, 20, "medium"),
    ([1] + [0] * 6, 30, 1, 0.14, 65.61, (0.14, 0.0, 1.14), 4.2, 7.14, 8, None),
    ([1, 1, 1, 0, 0], 15, 9, 0.6, 85.2, (0.6, 0.0, 1.6), 9.0, 15.0, None, "high"),
    ([1] * 7, 7, 0, 1.0, 95.0, (1.0, 0.0, 2.0), 7.0, 0.0, 0, "critical"),
    ([1000], 7, 7001, 1000.0, 95.0, (1000.0, 820.0, 1180.0), 7000.0, 7.0, None, "critical"),
]


@pytest.mark.parametrize("case", CASES, ids=[f"case{i + 1}" for i in range(len(CASES))])
def test_worked_cases(spark, case):
    series, days, stock, avg, acc, day1, total, est, offset, severity = case
    products, sales = _tables(spark, {1: series}, {1: stock})
    row = fc.forecast_summary(products, sales, days, AS_OF.isoformat()).collect()[0]
    assert row.average_daily_demand == avg
    assert row.model_accuracy == acc
    assert row.total_predicted_demand == total
    assert row.estimated_days_to_stockout == est
    expected_date = None if offset is None else AS_OF + dt.timedelta(days=offset)
    assert row.projected_stockout_date == expected_date
    assert row.at_risk == (severity is not None)
    stats = fc.demand_stats(products, sales)
    first = fc.demand_forecast(stats, days, AS_OF.isoformat()).orderBy("forecast_date").first()
    assert (first.predicted_demand, first.confidence_lower, first.confidence_upper) == day1
    alerts = predicted_stockout_alerts(fc.forecast_summary(products, sales, days,
                                                           AS_OF.isoformat()), days).collect()
    assert [a.severity for a in alerts] == ([severity] if severity else [])


def test_horizon_must_be_allowed(spark):
    products, sales = _tables(spark, {1: [1, 2]}, {1: 5})
    with pytest.raises(ValueError):
        fc.forecast_summary(products, sales, 9)


def test_rounding_matches_exact_binary_half_up(spark):
    values = [1.005, 2.675, 0.125, 1.115, 4.444999, 8.345, -1.005, -2.5, 0.0, 1e-9, 123.455,
              0.285, 1.255, 10.075]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(r2(F.col("x"))).collect()]
    assert got == [plain_r2(v) for v in values]


def test_two_decimal_text(spark):
    df = spark.createDataFrame([(4.0,), (4.5,), (4.44,), (0.0,), (-2.5,), (17.06,)], "x double")
    got = [r[0] for r in df.select(two_decimal_text(F.col("x"))).collect()]
    assert got == ["4", "4.5", "4.44", "0", "-2.5", "17.06"]


@pytest.mark.parametrize("root_fixture", ["small_root", "odd_root"])
def test_summary_equals_plain_statement(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    from stocklens.plans.forecasting import forecast_summary

    got = {r.product_id: r for r in forecast_summary(spark, root).collect()}
    products = pd.read_parquet(f"{root}/products.parquet")
    sales = pd.read_parquet(f"{root}/sales_data.parquet")
    daily = sales.groupby(["product_id", "sale_date"])["quantity_sold"].sum().reset_index()
    active = products[products["is_active"].fillna(False).astype(bool)]
    assert set(got) == set(active["product_id"])
    for p in active.itertuples():
        s = daily[daily["product_id"] == p.product_id].sort_values("sale_date")
        stock = None if pd.isna(p.current_stock) else int(p.current_stock)
        exp = plain_forecast(list(s["quantity_sold"]), 30, stock, AS_OF)
        row = got[p.product_id]
        assert row.model_accuracy == exp["accuracy"], p.product_id
        assert row.total_predicted_demand == exp["total"], p.product_id
        assert row.average_daily_demand == exp["average"]
        assert row.estimated_days_to_stockout == exp["est"], p.product_id
        assert row.projected_stockout_date == exp["date"], p.product_id
        assert row.at_risk == exp["at_risk"], p.product_id
        assert row.risk_average_daily_demand == exp["risk_avg"]


def test_band_contains_prediction(spark, small_root):
    from stocklens.plans.forecasting import demand_forecast

    bad = demand_forecast(spark, small_root).where(
        (F.col("confidence_lower") > F.col("predicted_demand"))
        | (F.col("predicted_demand") > F.col("confidence_upper")))
    assert bad.count() == 0


def test_backtest_has_every_cutoff(spark, small_root):
    from stocklens.plans.forecasting import forecast_backtest

    rows = forecast_backtest(spark, small_root).collect()
    assert rows and all(r.cutoffs == 26 for r in rows)


def test_reorder_plan_rounds_up_to_reorder_quantity(spark):
    from stocklens.operators.planning import reorder_plan

    products = spark.createDataFrame(
        [(1, "A", "Alpha", 5, 10, 25, 2.0, 3.0, True), (2, "B", "Beta", 500, 10, 25, None, 4.0,
                                                         True),
         (3, "C", "Gamma", None, 0, 0, None, 1.5, True)],
        "product_id long, sku string, product_name string, current_stock int, "
        "reorder_level int, reorder_quantity int, cost_price double, unit_price double, "
        "is_active boolean").selectExpr(
        "*", "cast(cost_price as decimal(10,2)) as cp", "cast(unit_price as decimal(10,2)) as up"
    ).drop("cost_price", "unit_price").withColumnRenamed("cp", "cost_price") \
        .withColumnRenamed("up", "unit_price")
    _, sales = _tables(spark, {1: [2, 3], 2: [2, 3], 3: [1, 1]}, {1: 5, 2: 500, 3: 0})
    got = {r.product_id: r for r in reorder_plan(products, sales, 7, AS_OF.isoformat()).collect()}
    assert set(got) == {1, 3}
    # 7 days at 2.5 a day: 17.5 -> 18 units, plus level 10, minus stock 5.
    assert (got[1].units_short, got[1].order_quantity, float(got[1].order_cost)) == (23, 25, 50.0)
    assert (got[3].units_short, got[3].order_quantity, float(got[3].order_cost)) == (7, 7, 10.5)


def test_backtest_equals_plain_statement(spark, small_root):
    from stocklens.plans.forecasting import forecast_backtest

    got = {r.product_id: r for r in forecast_backtest(spark, small_root).collect()}
    products = pd.read_parquet(f"{small_root}/products.parquet")
    sales = pd.read_parquet(f"{small_root}/sales_data.parquet")
    daily = sales.groupby(["product_id", "sale_date"])["quantity_sold"].sum().reset_index()
    cutoffs = [dt.date(2025, 7, 1) + dt.timedelta(days=7 * i) for i in range(26)]
    for p in products[products["is_active"].astype(bool)].itertuples():
        d = daily[daily["product_id"] == p.product_id].sort_values("sale_date")
        errors, predicted, actual = [], 0.0, 0
        for c in cutoffs:
            history = list(d[d["sale_date"] < c]["quantity_sold"])
            exp = plain_forecast(history, 7, 0, c - dt.timedelta(days=1))
            total = 0.0
            for pred, _, _ in exp["predictions"]:
                total += pred
            window = d[(d["sale_date"] >= c) & (d["sale_date"] <= c + dt.timedelta(days=6))]
            act = int(window["quantity_sold"].sum())
            errors.append(abs(total - act))
            predicted += total
            actual += act
        row = got[p.product_id]
        assert row.cutoffs == 26 and row.total_actual == actual
        assert abs(row.total_predicted - predicted) < 1e-6
        assert abs(row.mean_abs_error - sum(errors) / 26) < 1e-6
