"""Writers for job outputs.

Every job writes whole tables into folders it is given. A folder is
replaced as a whole, so a rerun leaves exactly one copy; a job never writes
over a table it is reading, it writes the next version next to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklens.schemas import ALL_TABLES
from stocklens.session import path_exists
from stocklens.sources.tables import table_parts, table_path


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path``, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def declared(df: DataFrame, name: str) -> DataFrame:
    """Rows in the table's declared columns and types, so that every query can read
    them. Columns left out are null; others are refused, as are values that don't fit."""
    fields = ALL_TABLES[name].fields
    if unknown := set(df.columns) - {f.name for f in fields}:
        raise ValueError(f"{name} has no columns {sorted(unknown)}")
    return df.select(*[(F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType)
                       .alias(f.name) for f in fields])


def write_stored(df: DataFrame, out_dir: str, name: str) -> str:
    """Write the next version of a stored table into the folder ``out_dir``. Rows that an
    earlier run had listed there no longer belong to the table."""
    path = write_table(declared(df, name), table_path(out_dir, name))
    if path_exists(df.sparkSession, f"{out_dir.rstrip('/')}/{name}.parts"):
        _list_parts(df.sparkSession, out_dir, name, [path])
    return path


def _list_parts(spark: SparkSession, out_dir: str, name: str, parts: list[str]) -> None:
    (spark.createDataFrame([(p,) for p in parts], "value string").coalesce(1)
     .write.mode("overwrite").text(f"{out_dir.rstrip('/')}/{name}.parts"))


def append_rows(df: DataFrame, root: str, out_dir: str, name: str) -> str:
    """Write only new rows of a table into ``out_dir``, with the list of folders that
    hold its earlier rows under ``root``. Both folders stay readable as they are."""
    spark = df.sparkSession
    path = write_table(df, table_path(out_dir, name))
    earlier = [p for p in table_parts(spark, root, name) if path_exists(spark, p)]
    _list_parts(spark, out_dir, name, [*earlier, path])
    return path


def keep_rows(spark: SparkSession, root: str, out_dir: str, name: str) -> None:
    """Let ``out_dir`` list a table's rows under ``root``, unless it has its own."""
    earlier = [p for p in table_parts(spark, root, name) if path_exists(spark, p)]
    if earlier and not path_exists(spark, table_path(out_dir, name)):
        _list_parts(spark, out_dir, name, earlier)


def export_report(df: DataFrame, path: str, as_of) -> str:
    """Write report rows as JSON lines, each stamped with ``generated_at``."""
    stamped = df.withColumn("generated_at", F.to_timestamp(F.lit(str(as_of))))
    return export_json(stamped, path)


def export_json(df: DataFrame, path: str) -> str:
    """Write rows as JSON lines (UTF-8, text unescaped), replacing the folder."""
    (df.write.mode("overwrite").option("ignoreNullFields", "false")
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path))
    return path
