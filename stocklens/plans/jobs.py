"""Jobs that write: ledger posting, day-by-day replay, daily demand,
forecasts and report exports.

Each job reads its inputs from a folder of tables and writes complete new
table versions (``<name>.parquet`` folders) under the output folder it is
given, so the output of one run can be the input folder of the next. A
job never writes into the folder it reads from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.operators import alerts as al
from stocklens.operators import catalog as cat
from stocklens.operators import forecast as fc
from stocklens.operators import ledger as led
from stocklens.operators import sales as sal
from stocklens.operators.common import materialize
from stocklens.operators.models import choose_model, least_squares
from stocklens.operators.models import model_forecast as run_model
from stocklens.session import path_exists, run_folder
from stocklens.sources.sinks import (append_rows, declared, export_report, write_stored,
                                     write_table)
from stocklens.sources.tables import read_table, read_tables, table_parts


DECIDED = "decided_requests"  # seq of every request that a posting run has decided


def run_post_movement_requests(spark: SparkSession, root: str, out_dir: str,
                               requests: DataFrame | None = None) -> dict[str, str]:
    """Post movement requests onto the tables under ``root``.

    Writes under ``out_dir``: the outcome of every request, the refused
    ones as a quarantine, the posted rows as a part of the ledger (dated by
    ``requested_at``; earlier parts stay where they are), products with stock levels applied, and the stock
    history with the day's snapshots upserted. The table of decided requests
    lies beside the ledger and grows with it: requests that any earlier run
    decided are skipped, so no rerun posts them again.
    """
    if requests is None:
        requests = read_table(spark, root, "movement_requests")
    products, tx, history = read_tables(spark, root, "products", "transactions",
                                        "stock_history")
    parts = table_parts(spark, root, DECIDED)
    if path_exists(spark, parts[0]):
        decided = spark.read.parquet(*parts)
        requests = requests.join(decided, "seq", "left_anti")
    outcomes = materialize(led.post_movement_requests(requests, products, tx))
    posted = led.ledger_rows(outcomes).select(*tx.columns)
    paths = {
        "outcomes": write_table(outcomes, f"{out_dir}/movement_outcomes"),
        "quarantine": write_table(outcomes.where(F.col("outcome") != "posted"),
                                  f"{out_dir}/movement_quarantine"),
        "decided": append_rows(outcomes.select("seq"), root, out_dir, DECIDED),
        "transactions": append_rows(declared(posted, "transactions"), root, out_dir, "transactions"),
        "products": write_stored(led.next_products(products, outcomes), out_dir, "products"),
        "stock_history": write_stored(led.merge_stock_history(
            history, led.daily_stock_history(outcomes)), out_dir, "stock_history"),
    }
    return paths


def post_movement_requests_job(spark: SparkSession, root: str) -> DataFrame:
    """Run the posting job into a fresh folder; return the outcome rows."""
    out = run_folder(spark, "ledger")
    paths = run_post_movement_requests(spark, root, out)
    return spark.read.parquet(paths["outcomes"]).select(*led.OUTCOME_COLUMNS)


def run_daily_ledger_replay(spark: SparkSession, root: str, out_dir: str,
                            requests: DataFrame | None = None) -> DataFrame:
    """Post movement requests one received UTC day at a time.

    Day D reads the products, ledger and snapshots written for the day
    before and writes its own under ``out_dir/day=D``, so a failed day can
    be rerun without touching earlier days. Returns the per-day summary.
    """
    if requests is None:
        requests = read_table(spark, root, "movement_requests")
    requests = requests.withColumn("_day", F.to_date("received_at"))
    days = [r["_day"] for r in requests.select("_day").distinct().orderBy("_day").collect()]
    state = root
    summaries = []
    for day in days:
        day_dir = f"{out_dir}/day={day.isoformat()}"
        todays = requests.where(F.col("_day") == F.lit(day)).drop("_day")
        paths = run_post_movement_requests(spark, state, day_dir, requests=todays)
        outcomes = spark.read.parquet(paths["outcomes"])
        products = spark.read.parquet(paths["products"])
        summaries.append(_day_summary(outcomes, products, day))
        state = day_dir
    result = summaries[0]
    for s in summaries[1:]:
        result = result.unionByName(s)
    return result


def _day_summary(outcomes: DataFrame, products: DataFrame, day) -> DataFrame:
    counts = outcomes.agg(*[F.count(F.when(F.col("outcome") == o, 1)).cast("bigint").alias(o)
                            for o in led.OUTCOMES])
    stock = products.agg(F.coalesce(F.sum("current_stock"), F.lit(0)).cast("bigint")).scalar()
    return counts.withColumn("total_stock", stock).select(
        F.lit(day).cast("date").alias("run_date"), "posted", "invalid", "product_not_found",
        "insufficient_stock", "duplicate_reference", "total_stock")


def run_daily_sales(spark: SparkSession, root: str, out_dir: str) -> str:
    """Derive the daily demand table from stock-out movements and write it
    as a new version of ``sales_data``."""
    daily = sal.daily_sales(read_table(spark, root, "transactions"))
    return write_stored(daily.withColumn("created_at", F.current_timestamp()), out_dir, "sales_data")


def daily_sales_job(spark: SparkSession, root: str) -> DataFrame:
    path = run_daily_sales(spark, root, run_folder(spark, "daily_sales"))
    return spark.read.parquet(path).select(
        "product_id", "sale_date", F.col("quantity_sold").cast("bigint").alias("quantity_sold"),
        F.col("revenue").cast("decimal(20,2)").alias("revenue"), "sales_id")


def run_export_inventory_report(spark: SparkSession, root: str, out_dir: str,
                                as_of="2026-01-01 00:00:00") -> str:
    """Write the valuation report as JSON lines stamped with ``as_of``; the
    folder is replaced whole on rerun."""
    report = cat.inventory_report(*read_tables(spark, root, "products", "categories"))
    rows = report.select("product_id", "sku", "product_name", "category_name",
                         "current_stock", "stock_status", "stock_value")
    return export_report(rows, f"{out_dir}/inventory_report", as_of)


EXPORT_SCHEMA = ("product_id bigint, sku string, product_name string, category_name string, "
                 "current_stock int, stock_status string, stock_value decimal(21,2), "
                 "generated_at timestamp")


def export_inventory_report(spark: SparkSession, root: str) -> DataFrame:
    """Export the report and read the written files back."""
    path = run_export_inventory_report(spark, root, run_folder(spark, "export"))
    return (spark.read.schema(EXPORT_SCHEMA)
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))


def run_forecast(spark: SparkSession, root: str, out_dir: str, days: int = 30,
                 as_of="2026-01-01", product_ids: list[int] | None = None,
                 model=None, model_name: str = "model"
                 ) -> tuple[DataFrame, dict[str, str]]:
    """Forecast job for chosen active products (all by default): daily
    forecast rows; stored forecasts of those products replaced from as_of
    on; predicted-stockout alerts reconciled. Writes new versions of
    ``forecasts`` and ``alerts`` under ``out_dir``.

    With ``model`` (see :mod:`stocklens.operators.models`) the daily rows
    come from it where it succeeds and from the statistical forecast
    elsewhere; ``model_used`` says which. Risk and alerts follow the same
    predictions as the stored forecasts. The summary and the alert changes are
    written too, as the run's report.
    """
    products, sales, forecasts, alerts = read_tables(spark, root, "products", "sales_data",
                                                     "forecasts", "alerts")
    chosen = products
    if product_ids is not None:
        ids = spark.createDataFrame([(int(i),) for i in product_ids], "product_id long")
        chosen = products.join(ids, "product_id", "left_semi")
    stats = materialize(fc.demand_stats(chosen, sales))
    if model is None:
        rows = materialize(fc.demand_forecast(stats, days, as_of)
                           .withColumn("model_used", F.lit("statistical")))
        summary = fc.summary_from_stats(stats, chosen, days, as_of).withColumn(
            "model_used", F.lit("statistical"))
    else:
        rows = materialize(run_model(chosen, sales, days, as_of, model, model_name))
        summary = fc.summary_from_rows(rows, stats, chosen, days, as_of)
    summary_path = write_table(summary, f"{out_dir}/forecast_summary")
    summary = spark.read.parquet(summary_path)
    changes = materialize(al.reconcile_stockout_alerts(alerts, summary, days))
    paths = {
        "summary": summary_path,
        "alert_changes": write_table(changes, f"{out_dir}/alert_changes"),
        "forecasts": write_stored(fc.replace_forecasts(forecasts, rows, chosen, as_of),
                                  out_dir, "forecasts"),
        "alerts": write_stored(al.apply_stockout_changes(alerts, changes, f"{as_of} 00:00:00"),
                               out_dir, "alerts"),
    }
    return rows, paths


def run_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    rows, _ = run_forecast(spark, root, run_folder(spark, "forecast"))
    return rows


def replace_forecasts(spark: SparkSession, root: str) -> DataFrame:
    products, sales, forecasts = read_tables(spark, root, "products", "sales_data",
                                             "forecasts")
    rows = fc.demand_forecast(fc.demand_stats(products, sales), 30, "2026-01-01")
    return fc.replace_forecasts(forecasts, rows, products, "2026-01-01")


def model_forecast(spark: SparkSession, root: str) -> DataFrame:
    products, sales = read_tables(spark, root, "products", "sales_data")
    return run_model(products, sales, 30, "2026-01-01")


def run_model_forecast(spark: SparkSession, root: str, out_dir: str | None = None, days: int = 30,
                       as_of="2026-01-01", product_ids: list[int] | None = None,
                       model=least_squares, model_name: str = "least_squares") -> DataFrame:
    """Forecast job with a supplied model; one row per chosen product says which model
    its stored forecast, risk and alert come from, and what became of the alert."""
    _, paths = run_forecast(spark, root, out_dir or run_folder(spark, "model_forecast"), days, as_of,
                            product_ids, model, model_name)
    changes = spark.read.parquet(paths["alert_changes"]).select(
        "product_id", F.col("action").alias("alert_action"))
    return spark.read.parquet(paths["summary"]).join(changes, "product_id", "left").select(
        "product_id", "model_used", "total_predicted_demand", "risk_average_daily_demand",
        "estimated_days_to_stockout", "projected_stockout_date", "at_risk", "alert_action")


def choose_forecast_model(spark: SparkSession, root: str) -> DataFrame:
    return choose_model(*read_tables(spark, root, "products", "sales_data"))
