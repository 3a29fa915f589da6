"""Replenishment planning from the demand forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocklens.functions.rounding import r2
from stocklens.operators import forecast as fc
from stocklens.operators.common import date_lit
from stocklens.operators.replenishment import lead_days
from stocklens.operators.sales import daily_demand


def reorder_plan(products: DataFrame, sales_data: DataFrame, days: int = 30,
                 as_of="2026-01-01") -> DataFrame:
    """Per active product whose stock will not cover the forecast horizon
    plus its reorder level: the units short and an order rounded up to
    whole reorder quantities, with its cost at cost price (selling price
    when no cost is known).

    units_short = ceil(total predicted demand) + reorder_level - stock
    (stock NULL as 0); order_quantity = ceil(units_short / reorder_quantity)
    x reorder_quantity (the shortfall itself when no reorder quantity is set).
    """
    summary = fc.forecast_summary(products, sales_data, days, as_of).select(
        "product_id", "total_predicted_demand", "projected_stockout_date")
    base = products.where(F.col("is_active")).select(
        "product_id", "sku", "product_name", "current_stock", "reorder_level",
        "reorder_quantity", F.coalesce("cost_price", "unit_price").alias("_price"))
    j = base.join(summary, "product_id")
    stock = F.coalesce(F.col("current_stock"), F.lit(0)).cast("bigint")
    short = (F.ceil(F.col("total_predicted_demand")).cast("bigint")
             + F.coalesce(F.col("reorder_level"), F.lit(0)).cast("bigint") - stock)
    j = j.withColumn("units_short", short).where(F.col("units_short") > 0)
    qty = F.col("reorder_quantity").cast("bigint")
    order = (F.when(qty > 0, F.ceil(F.col("units_short") / qty).cast("bigint") * qty)
             .otherwise(F.col("units_short")))
    j = j.withColumn("order_quantity", order)
    return j.select("product_id", "sku", "product_name", "current_stock",
                    "total_predicted_demand", "projected_stockout_date", "units_short",
                    "order_quantity",
                    (F.col("order_quantity").cast("decimal(20,0)") * F.col("_price"))
                    .cast("decimal(31,2)").alias("order_cost"))


def reorder_plan_lead_time(products: DataFrame, sales_data: DataFrame,
                           lead_times: DataFrame) -> DataFrame:
    """Active products whose stock won't last over their supplier's lead time with the
    reorder level left: the units short, and an order of whole reorder quantities with
    its cost at cost price (selling price when no cost is known).

    The forecast runs over each product's own lead time, 30 days where it isn't known.
    """
    stats = fc.demand_stats(products, sales_data).select("product_id", "recent_average", "trend")
    lead = F.col("lead_time_days")
    # A sequence from 1 to 0 would count down, so the sum over no days is set apart.
    daily = fc.predictions(F.col("recent_average"), F.col("trend"), F.greatest(lead, F.lit(1)))
    total = F.aggregate(daily, F.lit(0.0), lambda a, x: a + x)
    lot = F.when(F.col("reorder_quantity") >= 1, F.col("reorder_quantity")).otherwise(50).cast("long")
    need = (F.col("expected_demand").cast("decimal(20,2)")
            + F.coalesce("reorder_level", F.lit(10)) - F.coalesce("current_stock", F.lit(0)))
    plan = (lead_days(products, lead_times).join(stats, "product_id")
            .withColumn("_total", F.when(lead > 0, total).otherwise(0.0))
            .withColumn("expected_demand", r2(F.col("_total")))
            .withColumn("units_short", F.ceil(need).cast("long")).where("units_short > 0")
            .withColumn("_lot", lot)
            .withColumn("order_quantity", F.expr("(units_short + _lot - 1) div _lot * _lot")))
    cost = F.col("order_quantity").cast("decimal(20,0)") * F.coalesce("cost_price", "unit_price")
    return plan.select("product_id", "lead_time_days", "expected_demand", "units_short",
                       "order_quantity", cost.cast("decimal(31,2)").alias("order_cost"))


def slow_seller_forecast(products: DataFrame, sales_data: DataFrame, days: int = 30,
                         as_of="2026-01-01", share: float = 0.05) -> DataFrame:
    """Demand and cover over calendar days, for products that sell rarely.

    The chance of a day with demand and the size of such a day's demand are smoothed
    apart: each day moves the chance, and each day with demand moves the size, by ``share``
    of the way to what happened. A value smoothed like this is a weighted sum, with
    weights that follow from how many days came after, so no day-by-day loop is needed.
    """
    daily = daily_demand(sales_data).where((F.col("sale_date") < date_lit(as_of))
                                           & (F.col("quantity") > 0))
    newest_first = Window.partitionBy("product_id").orderBy(F.desc("sale_date"))
    first = F.min("sale_date").over(Window.partitionBy("product_id")) == F.col("sale_date")
    weight = F.when(first, 1.0).otherwise(share)
    keep = F.lit(1.0 - share)
    weighed = daily.select(
        "product_id", "quantity",
        (weight * F.pow(keep, F.datediff(date_lit(as_of), "sale_date") - 1)).alias("_of_days"),
        (weight * F.pow(keep, F.row_number().over(newest_first) - 1)).alias("_of_sales"))
    found = weighed.groupBy("product_id").agg(
        F.sum("_of_days").alias("_p"), F.sum(F.col("_of_sales") * F.col("quantity")).alias("_s"))
    rate = F.col("demand_probability") * F.col("demand_size")
    return products.where("is_active").join(found, "product_id", "left").select(
        "product_id", "current_stock", F.coalesce("_p", F.lit(0.0)).alias("demand_probability"),
        F.coalesce("_s", F.lit(0.0)).alias("demand_size")).withColumn("daily_demand", rate).select(
        "product_id", "demand_probability", "demand_size", "daily_demand",
        (F.col("daily_demand") * days).alias("total_predicted_demand"),
        F.when(F.col("daily_demand") > 0, F.coalesce("current_stock", F.lit(0)) / F.col("daily_demand"))
        .alias("days_of_cover"))
