"""Helpers shared by the corpus operators: what a word is, tables, batches."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.session import checkpoint_root, run_folder
from cardwise.sources.readers import table_path

# A word is a run of characters other than the six ASCII white-space characters.
WORD = r"[^\x20\x09-\x0D]+"
SPACES = " \t\n\x0b\x0c\r"

# Rows of long texts are handed to Python workers in batches of about this size.
BATCH_BYTES = 16 << 20


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """The table stored as ``<folder>/<name>.parquet``, with its own schema."""
    return spark.read.parquet(table_path(folder, name))


# Folders that ``store`` made, by the table read from them.
_stored: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
# Lets Spark delete the shuffle files of a query when it ends, not when the driver collects its garbage.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back.

    The stored table outlives lost executors, and Spark knows its true size
    when it plans a join with it. Shuffle files go as soon as it is written.
    """
    spark = df.sparkSession
    folder = run_folder(spark, name)
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(f"{folder}/{name}")
    finally:
        spark.conf.unset(FREE_SHUFFLES) if before is None else spark.conf.set(FREE_SHUFFLES, before)
    table = spark.read.schema(df.schema).parquet(f"{folder}/{name}")
    _stored[table] = folder
    return table


def discard(table: DataFrame) -> None:
    """Delete what ``store`` wrote for ``table``, which nothing may read any more."""
    spark = table.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_stored.pop(table))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` in the shared folder, so that later stages start from it."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def bound_batches(spark: SparkSession, size: int = BATCH_BYTES) -> None:
    """Let Arrow batches end by bytes as well as by rows.

    Texts vary from a word to megabytes; without a bound in bytes, ten
    thousand long ones would meet in one batch of a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(size))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)
