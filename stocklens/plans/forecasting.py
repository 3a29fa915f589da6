"""Demand forecast queries over products and the daily sales table."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from stocklens.operators import demand_model as dm
from stocklens.operators import forecast as fc
from stocklens.session import run_folder
from stocklens.sources.tables import read_tables

AS_OF_DATE = "2026-01-01"
HORIZON = 30


def forecast_summary(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: forecast, cover and stockout risk for every active product."""
    products, sales = read_tables(spark, root, "products", "sales_data")
    return fc.forecast_summary(products, sales, HORIZON, AS_OF_DATE)


def demand_stats(spark: SparkSession, root: str) -> DataFrame:
    return fc.demand_stats(*read_tables(spark, root, "products", "sales_data"))


def demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    stats = fc.demand_stats(*read_tables(spark, root, "products", "sales_data"))
    return fc.demand_forecast(stats, HORIZON, AS_OF_DATE)


def stockout_risk(spark: SparkSession, root: str) -> DataFrame:
    products, sales = read_tables(spark, root, "products", "sales_data")
    risk = fc.stockout_risk(fc.demand_stats(products, sales), products, HORIZON, AS_OF_DATE)
    return risk.select("product_id", "current_stock", "raw_at_risk",
                       "estimated_days_to_stockout", "projected_stockout_date",
                       "risk_average_daily_demand")


def apply_risk_policy(spark: SparkSession, root: str) -> DataFrame:
    products, sales = read_tables(spark, root, "products", "sales_data")
    risk = fc.stockout_risk(fc.demand_stats(products, sales), products, HORIZON, AS_OF_DATE)
    final = fc.apply_risk_policy(risk, HORIZON, min_demand=0.25, max_days=30)
    return final.select("product_id", "at_risk", "estimated_days_to_stockout",
                        "projected_stockout_date", "applied_days_threshold",
                        "min_daily_demand_threshold")


def forecast_backtest(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_backtest(*read_tables(spark, root, "products", "sales_data"))


def forecast_vs_actuals(spark: SparkSession, root: str) -> DataFrame:
    return fc.forecast_vs_actuals(*read_tables(spark, root, "forecasts", "sales_data"),
                                  as_of=AS_OF_DATE)


FORECAST_VS_ACTUALS_SQL = """
WITH f AS (
  SELECT product_id, forecast_date,
         arg_max_null(predicted_demand, (generated_at, forecast_id)) AS predicted_demand,
         arg_max_null(confidence_lower, (generated_at, forecast_id)) AS confidence_lower,
         arg_max_null(confidence_upper, (generated_at, forecast_id)) AS confidence_upper
  FROM forecasts WHERE forecast_date < DATE '2026-01-01' GROUP BY product_id, forecast_date),
a AS (SELECT product_id, sale_date, sum(quantity_sold) AS q FROM sales_data GROUP BY 1, 2)
SELECT f.product_id, f.forecast_date, f.predicted_demand,
       CAST(COALESCE(a.q, 0) AS BIGINT) AS actual,
       CAST(abs(f.predicted_demand - COALESCE(a.q, 0)) AS DECIMAL(21,2)) AS abs_error,
       COALESCE(a.q, 0) BETWEEN f.confidence_lower AND f.confidence_upper AS within_band
FROM f LEFT JOIN a ON f.product_id = a.product_id AND f.forecast_date = a.sale_date
"""


def reorder_plan(spark: SparkSession, root: str) -> DataFrame:
    from stocklens.operators.planning import reorder_plan as plan

    products, sales = read_tables(spark, root, "products", "sales_data")
    return plan(products, sales, HORIZON, AS_OF_DATE)


def catalogue_demand_model(spark: SparkSession, root: str) -> DataFrame:
    """A model learned from all products before the last quarter of 2025, tested on that
    quarter."""
    return run_catalogue_demand_model(spark, root, run_folder(spark, "demand-model"))


def run_catalogue_demand_model(spark: SparkSession, root: str, model_dir: str,
                               cutoff="2025-10-03", days: int = 90) -> DataFrame:
    """Learn the model from sales before ``cutoff``, save it in ``model_dir``, and set what the
    saved model predicts for the following days beside the units sold.

    ``demand_model.predict`` takes the model that ``PipelineModel.load(model_dir)`` reads.
    """
    products, sales = read_tables(spark, root, "products", "sales_data")
    dm.learn(products, sales, cutoff, days).write().overwrite().save(model_dir)
    predicted = dm.predict(PipelineModel.load(model_dir), products, sales, cutoff, days)
    return dm.with_actual_units(predicted, sales, cutoff, days)
