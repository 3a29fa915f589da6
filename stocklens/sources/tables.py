"""Typed scans of the stored tables and request streams.

Every table is read with its declared schema, never an inferred one, so a
file with a drifting type fails loudly instead of silently changing results.
Stored Parquet files may be nullable where the declared column is not; the
scan keeps Spark's nullable reading and the quality checks report breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stocklens.schemas import ALL_TABLES
from stocklens.session import path_exists


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def table_parts(spark: SparkSession, root: str, name: str) -> list[str]:
    """The folders that hold a table's rows: those listed in ``<name>.parts`` where a
    job appended to a table of another folder, else the table's own."""
    listed = f"{root.rstrip('/')}/{name}.parts"
    if path_exists(spark, listed):
        return [r.value for r in spark.read.text(listed).collect()]
    return [table_path(root, name)]


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one table under ``root`` with its declared schema.

    Days, months and years are UTC throughout, so the scan pins the
    session time zone to UTC.
    """
    if spark.conf.get("spark.sql.session.timeZone", "UTC") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    schema = ALL_TABLES[name]
    return spark.read.schema(_nullable(schema)).parquet(*table_parts(spark, root, name))


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict,
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 64) -> DataFrame:
    """Scan one table of a live relational database with its declared
    schema. With ``partition_column`` (an id column) and bounds, the scan is
    split into ``partitions`` parallel range queries instead of one."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", name)
    for key, value in properties.items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", int(lower)).option("upperBound", int(upper))
                  .option("numPartitions", int(partitions)))
    df = reader.load()
    schema = ALL_TABLES[name]
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
