"""Streaming sources and the batch-keyed tables the streaming jobs write.

Receipts arrive as Parquet files dropped by the till upload process. The
stream reads them with the fixed schema (a file stream never infers).

Stateful jobs emit, after every micro-batch, the rows whose state changed.
They are written to ``<table>/batch_id=<n>`` with overwrite, so replaying a
micro-batch after a restart rewrites the same folder instead of adding rows;
the current table is the latest row per key across batch folders.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.schema import RECEIPTS_SCHEMA


def receipt_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of receipts from Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(RECEIPTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(source)


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Replace the folder of micro-batch ``batch_id`` in ``table`` with ``df``."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def latest_per_key(spark: SparkSession, table: str, keys: list[str], columns: list[str], among: DataFrame | None = None) -> DataFrame:
    """The row of the latest micro-batch for each key of a batch-keyed table, or for the keys found in ``among``."""
    df = spark.read.parquet(table)
    if among is not None:
        df = df.join(among, keys, "left_semi")
    latest = F.max(F.struct(F.col("batch_id"), *[F.col(c) for c in columns])).alias("_v")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in columns])


def run_until_idle(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger, re-raising its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
