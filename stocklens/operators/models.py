"""Pluggable per-product demand models with a statistical fallback.

A model is a plain function ``model(x, y, future_x) -> predictions`` over
NumPy arrays: ``x`` is the day offset of each observed date from ``as_of``
(negative), ``y`` the daily total, ``future_x`` the offsets 1..H. It runs on one
product's daily series at a time, which is bounded by the calendar rather than by the size
of the sales table; bands and rounding are computed for many products at once. A
model that raises, or returns a wrong-sized or non-finite result or one that the
forecasts table can't hold, fails for that product alone; the product then gets the statistical forecast, and
``model_used`` says which ran. A model is only fitted on at least two
distinct dates.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.functions.rounding import r2, r2_array
from stocklens.operators import forecast as fc
from stocklens.operators.common import date_lit, materialize, ship_by_value
from stocklens.operators.sales import daily_demand

LARGEST = 99_999_999.99  # what the stored forecasts can hold


_last_line: dict = {}


def least_squares(x: np.ndarray, y: np.ndarray, future_x: np.ndarray) -> np.ndarray:
    """Ordinary least-squares line through the daily totals. The last line is kept, as
    its fitted values are asked for after its predictions."""
    key = x.tobytes(), y.tobytes()
    if key not in _last_line:
        if not _several(x):
            raise ValueError("a line needs at least two distinct dates")
        design = np.ones((len(x), 2))
        design[:, 1] = x
        _last_line.clear()
        _last_line[key] = np.linalg.lstsq(design, y, rcond=None)[0]
    a, b = _last_line[key]
    return a + b * future_x


def _several(x: np.ndarray) -> bool:
    return len(x) > 1 and bool(x.min() < x.max())


def fit(model: Callable, x: np.ndarray, y: np.ndarray, future: np.ndarray
        ) -> tuple[np.ndarray, float, float] | None:
    """The model's plain predictions, the mean of ``y`` and the root mean square error
    of the fitted values; None where the model fails."""
    if not _several(x):
        return None
    try:
        # Copies, as a model may change the arrays it is given.
        raw = np.asarray(model(x.copy(), y.copy(), future.copy()), dtype="float64")
        fitted = np.asarray(model(x.copy(), y.copy(), x.copy()), dtype="float64")
    except Exception:
        return None
    if raw.shape != future.shape or fitted.shape != y.shape or not (
            np.isfinite(raw).all() and np.isfinite(fitted).all()):
        return None
    return raw, float(y.mean()), math.sqrt(((y - fitted) ** 2).mean())


def bands(fits: list[tuple[np.ndarray, float, float]], days: int) -> dict[str, np.ndarray]:
    """Predictions in cents with their band and accuracy, a row for each of the ``fits``;
    ``fits_table`` tells which of them the forecasts table can hold."""
    raw = np.array([f[0] for f in fits], dtype="float64").reshape(-1, days)
    mean, rmse = np.array([f[1:] for f in fits], dtype="float64").reshape(-1, 2).T
    p = np.maximum(0.0, r2_array(np.clip(raw, None, LARGEST))) + 0.0
    volatility = np.divide(rmse, mean, out=np.ones_like(mean), where=mean > 0)
    delta = np.maximum(1.0, r2_array(np.clip(p * (0.18 + volatility * 0.05)[:, None], None, LARGEST)))
    upper = r2_array(p + delta)
    return {"predicted_demand": p, "confidence_lower": np.maximum(0.0, r2_array(p - delta)) + 0.0,
            "confidence_upper": upper,
            "model_accuracy": np.clip(r2_array(95.0 - volatility * 12.0), 55.0, 96.0),
            "fits_table": upper.max(axis=1) < LARGEST}


def _histories(products: DataFrame, sales_data: DataFrame, as_of) -> DataFrame:
    """(product_id, x, y) of each active product with sales: day offsets from ``as_of``
    and totals, in order of the days. An array has at most one value for a calendar day."""
    active = products.where(F.col("is_active")).select("product_id")
    return (daily_demand(sales_data).where(
        "quantity >= 0 and sale_date is not null").join(active, "product_id", "left_semi")
            .groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct(
                F.datediff("sale_date", date_lit(as_of)).cast("double").alias("x"),
                F.col("quantity").cast("double").alias("y")))).alias("days"))
            .select("product_id", "days.x", "days.y"))


def model_forecast(products: DataFrame, sales_data: DataFrame, days: int = 30,
                   as_of="2026-01-01", model: Callable = least_squares,
                   model_name: str = "least_squares") -> DataFrame:
    """Per active product and day 1..H, the supplied model's forecast where
    it succeeds, else the statistical forecast."""
    def run(batches):
        future = np.arange(1, days + 1, dtype="float64")
        for batch in batches:
            found = [fit(model, x, y, future) for x, y in zip(batch["x"], batch["y"])]
            made = np.array([f is not None for f in found], dtype=bool)
            of = bands([f for f in found if f is not None], days)
            held = of.pop("fits_table")
            yield pd.DataFrame({"product_id": batch["product_id"].to_numpy()[made][held],
                                **{name: pd.Series(list(values[held]), dtype=object)
                                   for name, values in of.items()}})

    daily = ("predicted_demand", "confidence_lower", "confidence_upper")
    # The fitted rows feed both the result and the fallback's anti join, so
    # the Python step is materialised once rather than run twice.
    fitted = materialize(_histories(products, sales_data, as_of).mapInPandas(
        run, f"product_id long, {', '.join(f'{c} array<double>' for c in daily)}, model_accuracy double"))
    rows = fitted.select("product_id", "model_accuracy", F.posexplode(F.arrays_zip(*daily)).alias(
        "_i", "_e")).select(
        "product_id", F.date_add(date_lit(as_of), F.col("_i") + 1).alias("forecast_date"),
        *[F.col(f"_e.{c}") for c in daily], "model_accuracy", F.lit(model_name).alias("model_used"))
    rest = products.join(fitted.select("product_id"), "product_id", "left_anti")
    fallback = fc.demand_forecast(fc.demand_stats(rest, sales_data), days, as_of).withColumn(
        "model_used", F.lit("statistical"))
    return rows.unionByName(fallback.select(*rows.columns))


def total_predictions(rows: DataFrame, name: str) -> DataFrame:
    """Per product, the sum of its daily predictions, exact to the cent."""
    return rows.groupBy("product_id").agg(
        F.sum(F.col("predicted_demand").cast("decimal(20,2)")).cast("double").alias(name))


def backtest_model(products: DataFrame, sales_data: DataFrame, model: Callable,
                   first_cutoff="2025-07-01", cutoffs: int = 26, days: int = 7) -> DataFrame:
    """(product_id, cutoff, model_predicted): what the model predicts for the ``days``
    from each weekly cutoff on, knowing only sales before it. All cutoffs of a product
    are fitted in one pass over its daily totals; those where the model fails have no row."""
    start = dt.date.fromisoformat(str(first_cutoff)[:10])

    def run(batches):
        future = np.arange(1, days + 1, dtype="float64")
        for batch in batches:
            keys, found = [], []
            for product, x, y in zip(batch["product_id"], batch["x"], batch["y"]):
                for week in range(cutoffs):
                    known = np.searchsorted(x, 7 * week, "right")
                    of = fit(model, x[:known] - 7 * week, y[:known], future)
                    if of is not None:
                        keys.append((product, start + dt.timedelta(days=7 * week)))
                        found.append(of)
            of = bands(found, days)
            yield pd.DataFrame(keys, columns=["product_id", "cutoff"]).assign(
                model_predicted=of["predicted_demand"].sum(axis=1))[of["fits_table"]]

    return _histories(products, sales_data, start - dt.timedelta(days=1)).mapInPandas(
        run, "product_id long, cutoff date, model_predicted double")


def choose_model(products: DataFrame, sales_data: DataFrame, days: int = 30, as_of="2026-01-01",
                 model: Callable = least_squares, model_name: str = "least_squares") -> DataFrame:
    """Per active product, the mean back-test errors of the statistical forecast and of
    the model, the one with the smaller error, and its total for the next ``days``.

    Where the model fails at a cutoff, the statistical prediction counts for it there,
    as it does in a forecast. On equal errors the statistical forecast is chosen.
    """
    weeks = fc.backtest_cutoffs(products, sales_data).join(
        backtest_model(products, sales_data, model), ["product_id", "cutoff"], "left")
    errors = weeks.groupBy("product_id").agg(
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("_s"),
        F.avg(F.abs(F.coalesce("model_predicted", "predicted") - F.col("actual"))).alias("_m"))
    errors = errors.select("product_id", r2(F.col("_s")).alias("statistical_error"),
                           r2(F.col("_m")).alias(f"{model_name}_error"))
    statistical = fc.demand_forecast(fc.demand_stats(products, sales_data), days, as_of)
    modelled = model_forecast(products, sales_data, days, as_of, model, model_name)
    wins = F.col(f"{model_name}_error") < F.col("statistical_error")
    return (errors.join(total_predictions(statistical, "_by_statistics"), "product_id")
            .join(total_predictions(modelled, "_by_model"), "product_id")
            .select(*errors.columns,
                    F.when(wins, model_name).otherwise("statistical").alias("best_model"),
                    F.when(wins, F.col("_by_model")).otherwise(F.col("_by_statistics"))
                    .alias("total_predicted_demand")))


ship_by_value(__name__)
