"""Replay of reorder settings over past demand, day by day.

Each product starts with its reorder level plus one reorder quantity in stock. Every
day due orders arrive, demand is served as far as the stock lasts, and when stock
and units on order are down to the reorder level, whole reorder quantities are ordered
until their sum is above it. Orders take the supplier's lead time.

Spark sums the ledger to one row per product and day; a product's days are bounded by the
calendar. The replay walks the days once for many products and levels at a time.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.common import date_lit, day_range, ship_by_value

WEEKS = 26  # highest candidate level, in weeks of average demand
CELLS = 4_000_000  # products x levels x days that a task holds at a time


def lead_days(products: DataFrame, lead_times: DataFrame) -> DataFrame:
    """The products with their supplier's lead time in days, 30 where it isn't known."""
    known = lead_times.select("product_id", F.when(F.col("lead_time_days") >= 0,
                                                   F.col("lead_time_days")).alias("_lead"))
    return products.join(known, "product_id", "left").withColumn(
        "lead_time_days", F.coalesce("_lead", F.lit(30)).cast("int")).drop("_lead")


def daily_issues(products: DataFrame, tx: DataFrame, lead_times: DataFrame, first,
                 last) -> DataFrame:
    """Per active product its reorder settings and the days (from 0) with demand."""
    day = F.datediff(F.to_date("transaction_date"), date_lit(first))
    days = (tx.where((F.col("transaction_type") == "out")
                     & day_range(F.col("transaction_date"), first, last))
            .groupBy("product_id", day.alias("day")).agg(F.sum("quantity").alias("units"))
            .where("units > 0").groupBy("product_id")
            .agg(F.collect_list("day").alias("days"), F.collect_list("units").alias("units")))
    level, lot = F.col("reorder_level"), F.col("reorder_quantity")
    settings = lead_days(products.where("is_active"), lead_times).select(
        "product_id", F.when(level >= 0, level).otherwise(10).cast("long").alias("level"),
        F.when(lot >= 1, lot).otherwise(50).cast("long").alias("lot"),
        F.col("lead_time_days").cast("long").alias("lead"))
    return settings.join(days, "product_id", "left")


def replay(demand: np.ndarray, level: np.ndarray, lot: np.ndarray,
           lead: np.ndarray) -> dict[str, np.ndarray]:
    """Replay ``demand`` (products x days) for each of the levels (products x levels)."""
    days, lot = demand.shape[1], lot[:, None]
    due = np.zeros((days + 1, *level.shape), "i8")  # the last entry: after the period
    stock, ordered = level + lot, np.zeros_like(level)
    coming, lost, empty_days, orders = (np.zeros_like(level) for _ in range(4))
    products, wait = np.arange(len(level)), np.maximum(lead, 1)
    for day in range(days):
        stock = stock + due[day]
        coming -= due[day]
        wanted = demand[:, day, None]
        missed = np.maximum(wanted - stock, 0)
        stock -= wanted - missed
        lost += missed
        empty_days += missed > 0
        below = level - stock - coming
        bought = np.where(below >= 0, (below // lot + 1) * lot, 0)
        due[np.minimum(day + wait, days), products] += bought
        coming += bought
        ordered += bought
        orders += bought > 0
    return {"lost_units": lost, "stockout_days": empty_days, "orders_placed": orders,
            "ordered_units": ordered, "closing_stock": stock, "on_order_units": coming}


def _groups(batches, days: int, levels: int):
    """The batches in pieces that fit, each with its demand (products x days)."""
    size = max(1, CELLS // (days * levels))
    for batch in batches:
        for at in range(0, len(batch), size):
            some = batch.iloc[at:at + size]
            demand = np.zeros((len(some), days), "i8")
            for i, (when, units) in enumerate(zip(some["days"], some["units"])):
                if when is not None:
                    demand[i, np.asarray(when, "i8")] = units
            yield some, demand


def _length(first, last) -> int:
    return (dt.date.fromisoformat(str(last)[:10]) - dt.date.fromisoformat(str(first)[:10])).days + 1


def replenishment_simulation(products: DataFrame, tx: DataFrame, lead_times: DataFrame,
                             first="2024-01-01", last="2025-12-31") -> DataFrame:
    """What the stored reorder settings would have lost and ordered, per active product."""
    days = _length(first, last)

    def run(batches):
        for some, demand in _groups(batches, days, 1):
            found = replay(demand, some[["level"]].to_numpy(), some["lot"].to_numpy(),
                           some["lead"].to_numpy())
            yield pd.DataFrame({"product_id": some["product_id"].to_numpy(),
                                "demand_units": demand.sum(axis=1),
                                **{name: values[:, 0] for name, values in found.items()}})

    return daily_issues(products, tx, lead_times, first, last).mapInPandas(
        run, "product_id long, demand_units long, lost_units long, stockout_days int, "
             "orders_placed int, ordered_units long, closing_stock long, on_order_units long")


def best_reorder_levels(products: DataFrame, tx: DataFrame, lead_times: DataFrame,
                        first="2024-01-01", last="2025-12-31", target: int = 95) -> DataFrame:
    """Per active product the lowest level that serves ``target`` percent of its demand.

    Levels of 0 to 26 weeks of average demand are tried, rounded up to whole units;
    ``best_level`` is null where none of them is enough.
    """
    days = _length(first, last)

    def run(batches):
        for some, demand in _groups(batches, days, WEEKS + 2):
            total = demand.sum(axis=1)
            tried = -(-7 * total[:, None] * np.arange(WEEKS + 1) // days)
            levels = np.column_stack([some["level"].to_numpy(), tried])
            lost = replay(demand, levels, some["lot"].to_numpy(), some["lead"].to_numpy())["lost_units"]
            enough = 100 * lost[:, 1:] <= (100 - target) * total[:, None]
            best, rows = enough.argmax(axis=1), np.arange(len(some))
            none = ~enough.any(axis=1)
            yield pd.DataFrame({
                "product_id": some["product_id"].to_numpy(), "demand_units": total,
                "stored_lost_units": lost[:, 0],
                "best_level": pd.array(tried[rows, best], "Int64"),
                "best_lost_units": pd.array(lost[rows, best + 1], "Int64"),
            }).assign(**{c: lambda d, c=c: d[c].mask(none) for c in ("best_level", "best_lost_units")})

    return daily_issues(products, tx, lead_times, first, last).mapInPandas(
        run, "product_id long, demand_units long, stored_lost_units long, best_level long, "
             "best_lost_units long")


def with_levels(products: DataFrame, best: DataFrame) -> DataFrame:
    """The products with the levels found; where there is none the stored one stays."""
    found = best.select("product_id", "best_level")
    return products.join(found, "product_id", "left").withColumn(
        "reorder_level", F.coalesce("best_level", "reorder_level")).select(*products.columns)


ship_by_value(__name__)
