"""Model forecasts with fallback, reference checks and forecast jobs."""

from __future__ import annotations

import datetime as dt
import json
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from stocklens.operators import forecast as fc
from stocklens.operators import ledger as led
from stocklens.operators.models import backtest_model, bands, least_squares, model_forecast
from stocklens.plans import jobs
from stocklens.sources.tables import read_table, read_tables
from tests.plain_ledger import WS, parse_int

AS_OF = dt.date(2026, 1, 1)


def _inputs(spark, series_by_product):
    products = spark.createDataFrame(
        [(pid, f"S{pid}", f"P{pid}", 10, 5, True) for pid in series_by_product],
        "product_id long, sku string, product_name string, current_stock int, "
        "reorder_level int, is_active boolean")
    rows, sid = [], 1
    for pid, series in series_by_product.items():
        for offset, q in series:
            rows.append((sid, pid, AS_OF - dt.timedelta(days=offset), q))
            sid += 1
    sales = spark.createDataFrame(rows, "sales_id long, product_id long, sale_date date, "
                                        "quantity_sold int")
    return products, sales


def test_least_squares_and_fallback(spark):
    # Product 1 follows y = 10 + 0.5 x exactly (x = days from as_of, negative in
    # the past); product 2 has one date; product 3 makes the model fail.
    line = [(k, 10 - 0.5 * k) for k in range(1, 11)]
    products, sales = _inputs(spark, {1: [(k, int(v * 2)) for k, v in line],
                                      2: [(3, 4)], 3: [(1, 1), (2, 2)]})

    def model(x, y, future):
        if len(y) == 2 and y.sum() == 3:
            raise RuntimeError("made-up model failure for one product")
        design = np.column_stack([np.ones_like(x), x])
        (a, b), *_ = np.linalg.lstsq(design, y, rcond=None)
        return a + b * future

    out = model_forecast(products, sales, 7, AS_OF.isoformat(), model=model,
                         model_name="line").collect()
    by = {}
    for r in out:
        by.setdefault(r.product_id, []).append(r)
    assert {p: {r.model_used for r in rows} for p, rows in by.items()} == {
        1: {"line"}, 2: {"statistical"}, 3: {"statistical"}}
    first = sorted(by[1], key=lambda r: r.forecast_date)[0]
    assert first.predicted_demand == 21.0  # 2 * (10 + 0.5 * 1)
    assert all(r.confidence_lower <= r.predicted_demand <= r.confidence_upper for r in out)
    stats = fc.demand_stats(products, sales)
    stat_rows = {(r.product_id, r.forecast_date): r.predicted_demand
                 for r in fc.demand_forecast(stats, 7, AS_OF.isoformat()).collect()}
    for r in by[2] + by[3]:
        assert r.predicted_demand == stat_rows[(r.product_id, r.forecast_date)]


def _plain_reference(v):
    if v in (None, "", 0, False):
        return None
    text = v if isinstance(v, str) else str(v)
    text = re.sub(rf"^{WS}+|{WS}+$", "", text)
    return text or None


def test_duplicate_references_and_admission(spark, odd_root):
    requests = pd.read_parquet(f"{odd_root}/movement_requests.parquet").drop_duplicates("seq")
    products = pd.read_parquet(f"{odd_root}/products.parquet")
    tx = pd.read_parquet(f"{odd_root}/transactions.parquet")
    used = {(int(r.product_id), r.transaction_type, _plain_reference(r.reference_number).lower())
            for r in tx.itertuples() if _plain_reference(r.reference_number)}
    active = {int(r.product_id) for r in products.itertuples() if r.is_active is True}
    dup, admitted = set(), {}
    for r in requests.itertuples():
        try:
            body = json.loads(r.body)
        except ValueError:
            body = {}
        pid = body.get("product_id") if isinstance(body, dict) else None
        pid = None if pid is None else parse_int(pid)
        if pid is None:
            continue
        admitted[r.seq] = pid in active
        ref = _plain_reference(body.get("reference_number"))
        if ref is not None and (pid, r.transaction_type, ref.lower()) in used:
            dup.add(r.seq)
    from stocklens.sources.tables import read_tables

    req, prods, txs = read_tables(spark, odd_root, "movement_requests", "products",
                                  "transactions")
    got_dup = {r.seq for r in led.duplicate_references(req, txs).collect()}
    got_adm = {r.seq: r.admitted for r in led.with_active_product(req, prods).collect()}
    assert got_dup == dup
    assert got_adm == admitted


def test_replace_forecasts_keeps_history(spark):
    stored = spark.createDataFrame(
        [(1, 1, dt.date(2025, 12, 30), 1.0, 2), (2, 1, dt.date(2026, 1, 1), 1.0, 2),
         (3, 1, dt.date(2026, 1, 5), 1.0, 2), (4, 9, dt.date(2026, 1, 5), 1.0, 2),
         (5, 1, dt.date(2025, 12, 30), 1.0, 2)],
        "forecast_id long, product_id long, forecast_date date, p double, m int").select(
        "forecast_id", "product_id", "forecast_date",
        *[F.col("p").cast("decimal(10,2)").alias(c)
          for c in ("predicted_demand", "confidence_lower", "confidence_upper")],
        F.col("m").cast("decimal(5,2)").alias("model_accuracy"),
        F.lit(None).cast("timestamp").alias("generated_at"))
    products, sales = _inputs(spark, {1: [(1, 3), (2, 4)]})
    rows = fc.demand_forecast(fc.demand_stats(products, sales), 7, AS_OF.isoformat())
    out = fc.replace_forecasts(stored, rows, products, AS_OF.isoformat()).collect()
    kept = sorted(r.forecast_id for r in out if r.forecast_id < 100)
    assert kept == [1, 4, 5]
    new = [r for r in out if r.forecast_id >= 100]
    assert len(new) == 7 and min(r.forecast_date for r in new) == dt.date(2026, 1, 2)
    assert len({r.forecast_id for r in out}) == len(out)


def test_forecast_job_writes_versions(spark, small_root, scratch_dir):
    from stocklens.plans.jobs import run_forecast

    rows, paths = run_forecast(spark, small_root, scratch_dir, 7, "2026-01-01",
                               product_ids=[7, 999999])
    got = rows.collect()
    assert {r.product_id for r in got} == {7} and len(got) == 7
    forecasts = spark.read.parquet(paths["forecasts"])
    assert forecasts.where((F.col("product_id") == 7)
                           & (F.col("forecast_date") >= F.lit("2026-01-01").cast("date"))
                           ).count() == 7
    alerts = spark.read.parquet(paths["alerts"])
    assert alerts.select("alert_id").distinct().count() == alerts.count()


def test_forecast_job_with_a_model(spark, small_root, scratch_dir):
    from stocklens.operators.models import least_squares
    from stocklens.plans.jobs import run_forecast

    rows, paths = run_forecast(spark, small_root, scratch_dir, 7, "2026-01-01",
                               product_ids=[7], model=least_squares, model_name="least_squares")
    assert {r.model_used for r in rows.collect()} == {"least_squares"}
    assert spark.read.parquet(paths["forecasts"]).where("product_id = 7").count() >= 7


def test_supplied_model_decides_risk_and_alerts(spark, small_root, scratch_dir):
    def line_but_for_some(x, y, future):
        """A model that fails in different ways for some products, by their number of days."""
        if len(y) % 5 == 0:
            raise RuntimeError("made-up failure")
        if len(y) % 5 == 1:
            return np.full(len(future), 1e300)
        y -= y.min()  # changes its input
        slope, at = np.polyfit(x, y, 1)
        return at + slope * future

    got = {r.product_id: r for r in jobs.run_model_forecast(
        spark, small_root, scratch_dir, model=line_but_for_some, model_name="line").collect()}
    products, sales, stored, alerts = read_tables(spark, small_root, "products", "sales_data",
                                                  "forecasts", "alerts")
    plain = {r.product_id: r for r in fc.forecast_summary(products, sales).collect()}
    assert set(got) == set(plain) and {r.model_used for r in got.values()} == {"line", "statistical"}
    open_alerts = {r.product_id for r in alerts.where(
        "alert_type = 'predicted_stockout' and not is_resolved").collect()}
    forecasts = read_table(spark, scratch_dir, "forecasts")
    new = {r.product_id: r for r in forecasts.where("forecast_date >= '2026-01-01'").groupBy(
        "product_id").agg(F.count("*").alias("n"), F.sum("predicted_demand").alias("total")).collect()}
    stock = {p.product_id: p.current_stock or 0 for p in products.collect()}
    for pid, r in got.items():
        assert new[pid].n == 30 and float(new[pid].total) == pytest.approx(r.total_predicted_demand)
        if r.model_used == "statistical":
            assert all(r[c] == plain[pid][c] for c in (
                "total_predicted_demand", "at_risk", "estimated_days_to_stockout",
                "projected_stockout_date", "risk_average_daily_demand"))
        else:
            rate = r.total_predicted_demand / 30
            days = stock[pid] / rate if rate else None
            assert r.at_risk == (rate >= 0.245 and days is not None and days <= 30.004)
        assert r.alert_action == (("refresh" if pid in open_alerts else "insert") if r.at_risk
                                  else "resolve" if pid in open_alerts else None)
    kept = stored.where("forecast_date < '2026-01-01'").count()
    assert forecasts.where("forecast_date < '2026-01-01'").count() == kept


def test_better_model_of_each_product_is_chosen(spark, small_root):
    got = {r.product_id: r for r in jobs.choose_forecast_model(spark, small_root).collect()}
    products, sales = read_tables(spark, small_root, "products", "sales_data")
    tested = {r.product_id: r.mean_abs_error for r in fc.forecast_backtest(products, sales).collect()}
    assert set(got) == set(tested)
    for week in (0, 25):  # the first and last cutoff by a forecast from the sales before it
        cutoff = dt.date(2025, 7, 1) + dt.timedelta(days=7 * week)
        known = model_forecast(products, sales.where(F.col("sale_date") < F.lit(cutoff)), 7,
                               (cutoff - dt.timedelta(days=1)).isoformat())
        known = {r.product_id: r for r in known.groupBy("product_id").agg(
            F.sum("predicted_demand").alias("p"), F.first("model_used").alias("m")).collect()}
        found = {r.product_id: r.model_predicted for r in backtest_model(
            products, sales, least_squares).where(F.col("cutoff") == F.lit(cutoff)).collect()}
        assert {pid for pid, r in known.items() if r.m == "least_squares"} == set(found)
        assert all(found[pid] == pytest.approx(known[pid].p) for pid in found)
    for pid, r in got.items():
        assert r.statistical_error == pytest.approx(tested[pid], abs=0.0051)
        assert r.best_model == ("least_squares" if r.least_squares_error < r.statistical_error
                                else "statistical")


def test_products_are_fitted_in_batches_and_each_line_once(spark, small_root, monkeypatch):
    products, sales = read_tables(spark, small_root, "products", "sales_data")
    plan = backtest_model(products, sales, least_squares)._jdf.queryExecution().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
    solved, solve = [], np.linalg.lstsq
    monkeypatch.setattr(np.linalg, "lstsq", lambda *a, **k: solved.append(1) or solve(*a, **k))
    x, y = np.array([-9.0, -4.0, -1.0]), np.array([1.0, 6.0, 9.0])
    assert np.allclose(least_squares(x, y, np.array([1.0, 2.0])), [11, 12])
    assert np.allclose(least_squares(x, y, x), y) and len(solved) == 1


def test_bands_of_many_fits_equal_those_of_each():
    fits = [(np.array([1.006, -3.0]), 2.0, 0.5), (np.array([1e9, 2.0]), 0.0, 1.0)]
    found = bands(fits, 2)
    for i, of in enumerate(fits):
        for name, values in bands([of], 2).items():
            assert np.array_equal(found[name][i], values[0])
    assert found["fits_table"].tolist() == [True, False]
    assert found["predicted_demand"][0].tolist() == [1.01, 0.0]


def test_statistics_are_made_only_where_the_model_fails(spark, monkeypatch):
    products, sales = _inputs(spark, {1: [(1, 2), (2, 4)], 2: [(3, 4)], 3: []})
    asked, stats = [], fc.demand_stats
    monkeypatch.setattr(fc, "demand_stats", lambda p, s: asked.append(p) or stats(p, s))
    rows = model_forecast(products, sales, 7, AS_OF.isoformat())
    assert {(r.product_id, r.model_used) for r in rows.collect()} == {
        (1, "least_squares"), (2, "statistical"), (3, "statistical")}
    assert sorted(r.product_id for r in asked[0].collect()) == [2, 3]
