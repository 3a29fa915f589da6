"""Shared pieces of the corpus jobs: scans, stored intermediates, offsets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stocklens.session import run_folder


BATCH_ROWS = 1000  # texts that a Python worker holds at a time
_written: ContextVar[tuple[list[str], ...]] = ContextVar("written", default=())


def small_batches(spark: SparkSession) -> None:
    """Hand texts to Python workers in batches that fit their memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key, "10000")) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One corpus table under ``root``."""
    small_batches(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


@contextmanager
def passing_tables(spark: SparkSession) -> Iterator[None]:
    """Remove the tables that :func:`stored` writes in this block when it ends.

    Tables stored with ``keep`` outlive the block; they belong to the block around it,
    if there is one. After an error all tables stay.
    """
    folders: list[str] = []
    before = _written.set((*_written.get(), folders))
    try:
        yield
    finally:
        _written.reset(before)
    for folder in folders:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def stored(df: DataFrame, label: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so
    nothing upstream is computed twice or again after a lost executor.
    """
    small_batches(df.sparkSession)
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    blocks = _written.get()[:-1] if keep else _written.get()
    if blocks:
        blocks[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_or_empty(column: str | Column = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's bytes, from ``folder`` or $TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def running_start(sizes: DataFrame, order: str, size: str, start: str,
                  block: int = 4096) -> DataFrame:
    """Add the sum of ``size`` over all rows of smaller ``order``.

    ``order`` holds distinct non-negative whole numbers. Sums run within
    blocks of order numbers; only one row per block takes part in the
    global pass.
    """
    blocked = sizes.withColumn("_block", F.floor(F.col(order) / block))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy("_block").orderBy(order).rowsBetween(
        Window.unboundedPreceding, -1)
    blocks = (blocked.groupBy("_block").agg(F.sum(size).alias("_sum"))
              .select("_block", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_base")))
    return (blocked.withColumn(start, F.coalesce(F.sum(size).over(inside), F.lit(0)))
            .join(blocks, "_block")
            .withColumn(start, (F.col(start) + F.col("_base")).cast("long"))
            .drop("_block", "_base"))
