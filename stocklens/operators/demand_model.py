"""One demand model for the whole catalogue.

A product with little history says little about its own demand. This model is learned
from all products at once: how the units of one period follow from the product's
average and latest periods and its category's average. So a product without sales is
forecast from its category.

Sales are summed per product and period before the cutoff. The model learns from
predicting each of the latest periods from those before it, and then predicts the period
after the cutoff.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocklens.operators.catalog import active_products
from stocklens.operators.common import date_lit, small

FEATURES = ["average", "latest", "category_average"]


def period_features(products: DataFrame, sales_data: DataFrame, cutoff, days: int,
                    periods: int = 4) -> DataFrame:
    """Rows (product_id, period, units, features) of every active product.

    ``period`` 0 starts at the cutoff and has no ``units`` yet; period k starts k * ``days``
    days earlier. Features only look at sales before the period. Periods with nothing
    before them are left out, but for period 0.
    """
    age = F.datediff(date_lit(cutoff), "sale_date")
    past = sales_data.where(F.col("sale_date") < date_lit(cutoff)).select(
        "product_id", "quantity_sold", age.alias("age"))
    span = past.agg(F.coalesce(F.max("age"), F.lit(0))).scalar()
    number = F.ceil(F.col("age") / days).cast("int")  # 1 is the latest period
    # Every period older than those learned from only counts towards averages.
    units = past.groupBy("product_id").agg(*[
        F.sum(F.when(F.least(number, F.lit(periods + 2)) == k, F.col("quantity_sold"))).alias(str(k))
        for k in range(1, periods + 3)])
    rows = active_products(products).select("product_id", "category_id").join(
        units, "product_id", "left").fillna(0).withColumn("span", span)
    sold = [F.col(str(k)) for k in range(1, periods + 3)]
    examples = F.array(*[F.struct(
        F.lit(k).alias("period"),
        (sold[k - 1] if k else F.lit(None)).cast("double").alias("units"),
        F.coalesce(sum(sold[k:], F.lit(0)) * days / F.nullif(
            F.greatest(F.col("span") - k * days, F.lit(0)), F.lit(0)), F.lit(0.0)).alias("average"),
        sold[k].cast("double").alias("latest")) for k in range(periods + 1)])
    rows = (rows.select("product_id", F.coalesce("category_id", F.lit(-1)).alias("category_id"), "span",
                        F.inline(examples))
            .where((F.col("period") == 0) | (F.col("span") > F.col("period") * days)))
    categories = rows.groupBy("category_id", "period").agg(F.avg("average").alias("category_average"))
    return rows.join(small(categories), ["category_id", "period"])


def learn(products: DataFrame, sales_data: DataFrame, cutoff, days: int) -> PipelineModel:
    """The model of all products, from sales before ``cutoff``.

    Products count less the more they sell, as their units scatter more. Without a sale
    more than ``days`` days before the cutoff there is nothing to learn from: an error.
    """
    examples = period_features(products, sales_data, cutoff, days).where("period > 0").withColumn(
        "weight", 1 / (1 + F.abs("average")))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    if examples.isEmpty():
        raise ValueError(f"no sales more than {days} days before {cutoff} to learn from")
    line = LinearRegression(labelCol="units", weightCol="weight", predictionCol="predicted",
                            fitIntercept=False, solver="normal")
    return PipelineModel([vectors, line.fit(vectors.transform(examples))])


def predict(model: PipelineModel, products: DataFrame, sales_data: DataFrame, cutoff,
            days: int) -> DataFrame:
    """Units that each active product will sell in ``days`` days from the cutoff on."""
    rows = period_features(products, sales_data, cutoff, days).where("period = 0")
    return model.transform(rows).select(
        "product_id", F.greatest("predicted", F.lit(0.0)).alias("predicted_units"))


def with_actual_units(predicted: DataFrame, sales_data: DataFrame, cutoff, days: int) -> DataFrame:
    """Predictions beside the units sold on those days; returns count negative."""
    sold = sales_data.where((F.col("sale_date") >= date_lit(cutoff)) & (
        F.col("sale_date") < F.date_add(date_lit(cutoff), days))).groupBy("product_id").agg(
        F.sum("quantity_sold").cast("long").alias("actual_units"))
    return predicted.join(sold, "product_id", "left").fillna(0, ["actual_units"])
