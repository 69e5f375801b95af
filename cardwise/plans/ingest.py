"""Receipt ingestion: classify cards, quarantine undated rows, write a clean table by day.

Every uploaded row goes to exactly one output: rows with a datetime to the
clean table (partitioned by ``receipt_date``, card trimmed, status added),
rows without one, unchanged, to the quarantine. Both outputs are replaced on
each run, so running the job twice on the same input leaves the same
tables. The clean write uses a rebalance hint on the partition column:
adaptive execution splits a busy day across several files and merges quiet
ones, instead of one task per day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.cards import card_key, card_status
from cardwise.functions.dates import calendar_date
from cardwise.schema import RECEIPT_COLUMNS, RECEIPTS_SCHEMA
from cardwise.sources.readers import read_receipts
from cardwise.sources.sinks import write_table

CLEAN_COLUMNS = [
    "datetime",
    "receipt_date",
    "shop",
    "card",
    "card_status",
    "bonus_earned",
    "bonus_spent",
    "summ",
    "summ_with_disc",
    "doc_id",
]


def clean_receipts(receipts: DataFrame) -> DataFrame:
    """Dated rows with ``receipt_date``, trimmed ``card`` (null when blank) and ``card_status``."""
    return receipts.filter(F.col("datetime").isNotNull()).select(
        "datetime",
        calendar_date("datetime").alias("receipt_date"),
        "shop",
        card_key("card").alias("card"),
        card_status("card").alias("card_status"),
        "bonus_earned",
        "bonus_spent",
        "summ",
        "summ_with_disc",
        "doc_id",
    )


def quarantined_receipts(receipts: DataFrame) -> DataFrame:
    """Rows without a datetime, unchanged."""
    return receipts.filter(F.col("datetime").isNull()).select(*RECEIPT_COLUMNS)


def ingest_receipts(spark: SparkSession, receipts: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write the clean table partitioned by ``receipt_date`` and the quarantine; return the clean table."""
    clean = clean_receipts(receipts).hint("rebalance", "receipt_date")
    write_table(clean, clean_path, partition_by="receipt_date")
    write_table(quarantined_receipts(receipts), quarantine_path)
    return read_clean(spark, clean_path)


def write_checked_lines(checked: DataFrame, clean_path: str, quarantine_path: str) -> None:
    """Write receipt lines flagged ``clean`` to one table and all others, columns unchanged, to the other."""
    write_table(checked.filter("clean").drop("clean"), clean_path)
    write_table(checked.filter("NOT clean").drop("clean"), quarantine_path)


def report_load(report: DataFrame, root: str, load_id: str) -> DataFrame:
    """Write the quality counts of one load to ``<root>/quality/load_id=<load_id>`` and return them as stored.

    ``root`` also holds the loaded table, so the counts of every load stay
    beside it. Reporting a load again replaces its own counts only.
    """
    path = f"{root}/quality/load_id={load_id}"
    write_table(report.coalesce(1), path)
    return report.sparkSession.read.schema(report.schema).parquet(path)


def read_clean(spark: SparkSession, clean_path: str) -> DataFrame:
    """Read the clean table back with its declared schema, which also an empty table has."""
    schema = T.StructType([*RECEIPTS_SCHEMA.fields, T.StructField("card_status", T.StringType()), T.StructField("receipt_date", T.DateType())])
    return spark.read.schema(schema).parquet(clean_path).select(*CLEAN_COLUMNS)


def ingest_from_source(
    spark: SparkSession, source: str, clean_path: str, quarantine_path: str, format: str = "parquet", **options: str
) -> DataFrame:
    """Read uploads with the fixed schema (never inferred) and ingest them."""
    return ingest_receipts(spark, read_receipts(spark, source, format=format, **options), clean_path, quarantine_path)


# Reference SQL (DuckDB dialect) of the clean table.
INGEST_RECEIPTS_SQL = """
SELECT datetime, CAST(datetime AS DATE) AS receipt_date, shop,
       CASE WHEN length(trim(card, ' ')) > 0 THEN trim(card, ' ') END AS card,
       CASE WHEN card IS NULL OR length(trim(card, ' ')) = 0 THEN 'missing'
            WHEN regexp_matches(trim(card, ' '), '[^0-9]') THEN 'offline' ELSE 'valid' END AS card_status,
       bonus_earned, bonus_spent, summ, summ_with_disc, doc_id
FROM receipts WHERE datetime IS NOT NULL
"""
