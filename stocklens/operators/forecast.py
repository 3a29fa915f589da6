"""Statistical demand forecast, stockout risk and the risk policy.

Per product, the daily demand series (one value per sale date, negative
totals dropped, zeros kept, ``[0]`` when empty) is gathered into a date-ordered
array. The series is bounded by the number of calendar days, not by the
number of sales rows, so the array stays small however large the sales
table grows. All statistics are computed from that array with higher-order
functions in the same operation order as the original arithmetic, which keeps
the double results bit-identical:

* recent: mean of the last 7 values (all if fewer);
* previous: mean of the up to 7 values before those, else recent;
* trend = recent - previous; volatility = population deviation / recent
  (1 when recent is 0); accuracy = clamp(r2(95 - 12 * volatility), 55, 96);
* prediction for day d: max(0, r2(recent + trend * (d / 7))), with a band of
  max(1, r2(p * (0.18 + 0.05 * volatility))) around it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocklens.functions.rounding import floor_zero, r2
from stocklens.operators.catalog import active_products
from stocklens.operators.common import date_lit
from stocklens.operators.sales import daily_demand

HORIZONS = (7, 15, 30)


def check_horizon(days: int) -> int:
    if days not in HORIZONS:
        raise ValueError(f"forecast horizon must be one of {HORIZONS}, got {days!r}")
    return int(days)


def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _mean(arr: Column) -> Column:
    return _sum(arr) / F.size(arr).cast("double")


def daily_series(sales_data: DataFrame) -> DataFrame:
    """Per product, the date-ordered array of non-negative daily totals."""
    daily = daily_demand(sales_data).where(F.col("quantity") >= 0)
    return (daily.groupBy("product_id")
            .agg(F.array_sort(F.collect_list(F.struct("sale_date", "quantity"))).alias("_s"))
            .select("product_id",
                    F.transform("_s", lambda e: e["quantity"].cast("double")).alias("series")))


def series_stats(series: Column) -> dict[str, Column]:
    """Statistics of a non-empty double array, as column expressions."""
    n = F.size(series)
    recent_win = F.slice(series, F.greatest(n - 6, F.lit(1)), 7)
    prev_len = F.least(n - 7, F.lit(7))
    prev_win = F.when(prev_len > 0, F.slice(series, F.greatest(n - 13, F.lit(1)),
                                             F.greatest(prev_len, F.lit(1))))
    recent = _mean(recent_win)
    previous = F.coalesce(_mean(prev_win), recent)
    mean_all = _mean(series)
    variance = F.aggregate(series, F.lit(0.0),
                           lambda acc, x: acc + (x - mean_all) * (x - mean_all)) / n.cast("double")
    std = F.sqrt(variance)
    return {"recent": recent, "previous": previous, "std": std}


def demand_stats(products: DataFrame, sales_data: DataFrame) -> DataFrame:
    """Per active product: recent and previous weekly means, trend,
    population deviation, volatility and accuracy score."""
    series = daily_series(sales_data)
    base = (active_products(products).select("product_id")
            .join(series, "product_id", "left"))
    base = base.select(
        "product_id",
        F.coalesce(F.size("series"), F.lit(0)).cast("int").alias("observations"),
        F.coalesce(F.col("series"), F.array(F.lit(0.0))).alias("series"))
    stats = series_stats(F.col("series"))
    with_means = base.select("product_id", "observations",
                             stats["recent"].alias("recent_average"),
                             stats["previous"].alias("previous_average"),
                             stats["std"].alias("std_dev"))
    return with_means.select(
        "product_id", "observations", "recent_average", "previous_average",
        (F.col("recent_average") - F.col("previous_average")).alias("trend"),
        "std_dev", volatility(F.col("std_dev"), F.col("recent_average")).alias("volatility"),
    ).withColumn("model_accuracy", accuracy(F.col("volatility")))


def volatility(std: Column, recent: Column) -> Column:
    return F.when(recent > 0, std / recent).otherwise(F.lit(1.0))


def accuracy(vol: Column) -> Column:
    """``vol`` must be a column: the rounding repeats its input."""
    score = r2(F.lit(95.0) - vol * F.lit(12.0))
    return F.greatest(F.lit(55.0), F.least(F.lit(96.0), score))


def prediction_array(stats: DataFrame, days: int) -> Column:
    """Date-ordered array of the H predictions of a demand_stats row."""
    return predictions(F.col("recent_average"), F.col("trend"), days)


def predictions(recent: Column, trend: Column, days: int) -> Column:
    """The H predictions as an array. Lambda bodies are evaluated without
    code generation, so each step maps over the previous array and the
    rounding only ever repeats a lambda variable."""
    raw = F.transform(F.sequence(F.lit(1), F.lit(days)),
                      lambda d: recent + trend * (d.cast("double") / F.lit(7.0)))
    return F.transform(F.transform(raw, r2), floor_zero)


def demand_forecast(stats: DataFrame, days: int = 30, as_of="2026-01-01") -> DataFrame:
    """One row per product of ``stats`` and future day d = 1..H.

    The predictions and the band half-widths are built per product as
    arrays and exploded together, so filters on the output stop at the
    explode instead of being rewritten into the rounding arithmetic.
    """
    check_horizon(days)
    k = F.lit(0.18) + F.col("volatility") * F.lit(0.05)
    p = predictions(F.col("recent_average"), F.col("trend"), days)
    per_product = stats.select(
        "product_id", "model_accuracy", p.alias("_p"),
        F.transform(F.transform(p, lambda x: x * k), r2).alias("_d"))
    rows = per_product.select(
        "product_id", "model_accuracy",
        F.posexplode(F.arrays_zip(F.col("_p").alias("p"), F.col("_d").alias("d")))
        .alias("_i", "_e"))
    # The prediction and the band's half-width are whole cents, so the band
    # edges are exact in integer cents: rounding p -/+ delta to cents gives
    # the same doubles as the double subtraction followed by rounding.
    cents_p = F.round(F.col("_e.p") * F.lit(100.0)).cast("long")
    cents_d = F.round(F.greatest(F.lit(1.0), F.col("_e.d")) * F.lit(100.0)).cast("long")
    lower = (cents_p - cents_d).cast("double") / F.lit(100.0)
    upper = (cents_p + cents_d).cast("double") / F.lit(100.0)
    return rows.select(
        "product_id", F.date_add(date_lit(as_of), F.col("_i") + 1).alias("forecast_date"),
        F.col("_e.p").alias("predicted_demand"), floor_zero(lower).alias("confidence_lower"),
        upper.alias("confidence_upper"), "model_accuracy")


def stockout_risk(stats: DataFrame, products: DataFrame, days: int = 30,
                  as_of="2026-01-01") -> DataFrame:
    """Days of cover under the forecast and the projected stockout date."""
    check_horizon(days)
    preds = stats.select("product_id", prediction_array(stats, days).alias("_p"))
    with_stock = preds.join(products.select("product_id", "current_stock"), "product_id")
    return risk_from_predictions(with_stock, days, as_of)


def risk_from_predictions(df: DataFrame, days: int, as_of) -> DataFrame:
    """Risk columns from a ``_p`` prediction array and ``current_stock``."""
    total = _sum(F.col("_p"))
    m = total / F.lit(float(days))
    stock = F.coalesce(F.col("current_stock"), F.lit(0)).cast("double")
    staged = df.withColumn("_total", total).withColumn("_m", m)
    staged = staged.withColumn("_cover", F.when(F.col("_m") > 0, stock / F.col("_m")))
    raw = F.col("_cover").isNotNull() & (F.col("_cover") <= F.lit(float(days)))
    date = F.when(raw, F.date_add(date_lit(as_of), F.ceil("_cover").cast("int")))
    return staged.select(
        "*", F.coalesce(raw, F.lit(False)).alias("raw_at_risk"),
        r2(F.col("_cover")).alias("estimated_days_to_stockout"),
        date.alias("projected_stockout_date"),
        r2(F.col("_m")).alias("risk_average_daily_demand"))


def apply_risk_policy(risk: DataFrame, days: int = 30, min_demand: float = 0.25,
                      max_days: int = 30) -> DataFrame:
    """Final at_risk flag from a demand floor and a day threshold.

    The projected date is passed on unchanged, so a date may stand without
    the flag and the flag without a date.
    """
    threshold = max(1, min(int(days), int(max_days)))
    est = F.col("estimated_days_to_stockout")
    flag = ((F.col("risk_average_daily_demand") >= F.lit(float(min_demand)))
            & est.isNotNull() & (est <= F.lit(float(threshold))))
    return risk.withColumns({
        "at_risk": F.coalesce(flag, F.lit(False)),
        "applied_days_threshold": F.lit(threshold).cast("int"),
        "min_daily_demand_threshold": F.lit(float(min_demand)),
    })


def forecast_summary(products: DataFrame, sales_data: DataFrame, days: int = 30,
                     as_of="2026-01-01", min_demand: float = 0.25,
                     max_days: int = 30) -> DataFrame:
    """Per active product: forecast totals, accuracy and stockout risk.

    One plan: daily sums, the per-product series, the statistics, the
    horizon as an array, the risk and the policy. Writes nothing.
    """
    check_horizon(days)
    return summary_from_stats(demand_stats(products, sales_data), products, days, as_of,
                              min_demand, max_days)


def summary_from_stats(stats: DataFrame, products: DataFrame, days: int = 30,
                       as_of="2026-01-01", min_demand: float = 0.25,
                       max_days: int = 30) -> DataFrame:
    """:func:`forecast_summary` from already computed :func:`demand_stats`
    rows, so a job that also needs the daily rows computes the statistics
    once."""
    check_horizon(days)
    preds = stats.select("product_id", "recent_average", "model_accuracy",
                         prediction_array(stats, days).alias("_p"))
    return _summary(preds, products, days, as_of, min_demand, max_days)


def summary_from_rows(rows: DataFrame, stats: DataFrame, products: DataFrame, days: int = 30,
                      as_of="2026-01-01", min_demand: float = 0.25,
                      max_days: int = 30) -> DataFrame:
    """:func:`forecast_summary` from daily forecast rows, whichever model made them:
    totals, risk and cover follow these predictions. Adds ``model_used``."""
    check_horizon(days)
    found = rows.groupBy("product_id").agg(
        F.array_sort(F.collect_list(F.struct("forecast_date", "predicted_demand"))).alias("_s"),
        F.first("model_accuracy").alias("model_accuracy"), F.first("model_used").alias("model_used"))
    preds = found.join(stats.select("product_id", "recent_average"), "product_id").select(
        "product_id", "recent_average", "model_accuracy", F.col("_s.predicted_demand").alias("_p"))
    return _summary(preds, products, days, as_of, min_demand, max_days).join(
        found.select("product_id", "model_used"), "product_id")


def _summary(preds: DataFrame, products: DataFrame, days: int, as_of, min_demand: float,
             max_days: int) -> DataFrame:
    header = active_products(products).select("product_id", "sku", "product_name",
                                              "current_stock")
    joined = header.join(preds, "product_id")
    risk = apply_risk_policy(risk_from_predictions(joined, days, as_of), days, min_demand,
                             max_days)
    return risk.select(
        "product_id", "sku", "product_name", "current_stock",
        r2(F.col("_total")).alias("total_predicted_demand"),
        r2(F.col("recent_average")).alias("average_daily_demand"),
        "model_accuracy", "at_risk", "estimated_days_to_stockout", "projected_stockout_date",
        "risk_average_daily_demand", "applied_days_threshold", "min_daily_demand_threshold")


def backtest_cutoffs(products: DataFrame, sales_data: DataFrame, first_cutoff="2025-07-01",
                     cutoffs: int = 26, days: int = 7) -> DataFrame:
    """Per active product and weekly cutoff c, the forecast for c .. c+6 from the
    sales before c (``predicted``) and the demand recorded on those days (``actual``).

    Each product's full daily series (negatives kept for the actuals) is one
    bounded array; cutoffs are generated per product, never cross-joined.
    """
    daily = daily_demand(sales_data)
    arrays = (daily.groupBy("product_id")
              .agg(F.array_sort(F.collect_list(F.struct("sale_date", "quantity"))).alias("_d")))
    base = active_products(products).select("product_id").join(arrays, "product_id", "left")
    base = base.withColumn("_d", F.coalesce(
        "_d", F.array().cast("array<struct<sale_date:date,quantity:bigint>>")))
    start = date_lit(first_cutoff)
    cut = base.select("product_id", "_d", F.explode(F.sequence(
        start, F.date_add(start, 7 * (cutoffs - 1)), F.expr("INTERVAL 7 DAYS"))).alias("c"))
    history = F.transform(
        F.filter("_d", lambda e: (e["sale_date"] < F.col("c")) & (e["quantity"] >= 0)),
        lambda e: e["quantity"].cast("double"))
    cut = cut.withColumn("series", F.when(F.size(history) > 0, history)
                         .otherwise(F.array(F.lit(0.0))))
    window = F.filter("_d", lambda e: (e["sale_date"] >= F.col("c"))
                      & (e["sale_date"] <= F.date_add(F.col("c"), days - 1)))
    cut = cut.withColumn("actual", F.aggregate(window, F.lit(0).cast("bigint"),
                                               lambda acc, e: acc + e["quantity"]))
    stats = series_stats(F.col("series"))
    cut = cut.select("product_id", "c", "actual", stats["recent"].alias("recent"),
                     stats["previous"].alias("previous"))
    preds = predictions(F.col("recent"), F.col("recent") - F.col("previous"), days)
    return cut.select("product_id", F.col("c").alias("cutoff"), _sum(preds).alias("predicted"), "actual")


def forecast_backtest(products: DataFrame, sales_data: DataFrame, first_cutoff="2025-07-01",
                      cutoffs: int = 26, days: int = 7) -> DataFrame:
    """Weekly back-test of the statistical forecast, summed up per product."""
    return (backtest_cutoffs(products, sales_data, first_cutoff, cutoffs, days)
            .groupBy("product_id").agg(F.count(F.lit(1)).cast("int").alias("cutoffs"),
                 F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("mean_abs_error"),
                 F.sum("predicted").alias("total_predicted"),
                 F.sum("actual").cast("bigint").alias("total_actual")))


def forecast_vs_actuals(forecasts: DataFrame, sales_data: DataFrame,
                        as_of="2026-01-01") -> DataFrame:
    """Latest stored forecast per product and past day against the demand
    recorded that day."""
    past = forecasts.where(F.col("forecast_date") < date_lit(as_of))
    latest = (past.groupBy("product_id", "forecast_date")
              .agg(F.max_by(F.struct("predicted_demand", "confidence_lower",
                                     "confidence_upper"),
                            F.struct("generated_at", "forecast_id")).alias("_f")))
    actual = daily_demand(sales_data).withColumnRenamed("sale_date", "forecast_date")
    joined = latest.join(actual, ["product_id", "forecast_date"], "left")
    act = F.coalesce(F.col("quantity"), F.lit(0)).cast("bigint")
    pred = F.col("_f.predicted_demand")
    return joined.select(
        "product_id", "forecast_date", pred.alias("predicted_demand"), act.alias("actual"),
        F.abs(pred - act).cast("decimal(21,2)").alias("abs_error"),
        ((act >= F.col("_f.confidence_lower")) & (act <= F.col("_f.confidence_upper")))
        .alias("within_band"))


def replace_forecasts(stored: DataFrame, new_rows: DataFrame, products: DataFrame,
                      as_of="2026-01-01") -> DataFrame:
    """Next forecasts table: for re-forecast (active) products drop stored
    rows dated ``as_of`` or later, then append the new rows as decimals."""
    refreshed = active_products(products).select("product_id").withColumn("_r", F.lit(True))
    flagged = stored.join(refreshed, "product_id", "left")
    kept = flagged.where(F.col("_r").isNull()
                         | (F.col("forecast_date") < date_lit(as_of))).drop("_r")
    fresh = new_rows.select(
        "product_id", "forecast_date",
        F.col("predicted_demand").cast("decimal(10,2)").alias("predicted_demand"),
        F.col("confidence_lower").cast("decimal(10,2)").alias("confidence_lower"),
        F.col("confidence_upper").cast("decimal(10,2)").alias("confidence_upper"),
        F.col("model_accuracy").cast("decimal(5,2)").alias("model_accuracy"),
        F.to_timestamp(F.lit(str(as_of)[:10] + " 00:00:00")).alias("generated_at"),
        new_forecast_id(F.col("product_id"), F.col("forecast_date"), as_of).alias("forecast_id"))
    cols = ["product_id", "forecast_date", "predicted_demand", "confidence_lower",
            "confidence_upper", "model_accuracy", "generated_at", "forecast_id"]
    return kept.select(*cols).unionByName(fresh.select(*cols))


def new_forecast_id(product_id: Column, forecast_date: Column, as_of) -> Column:
    """Ids for new forecast rows, unique per product and date and far above
    stored ids: a fixed high offset plus product x 100000 + day number."""
    day = F.datediff(forecast_date, F.lit("1970-01-01").cast("date"))
    return (F.lit(4_000_000_000_000_000) + product_id * F.lit(100_000) + day).cast("bigint")
