"""Schema-enforcing readers.

Receipts may come from a Parquet export, a CSV extract or a database table
over JDBC. Each path ends in the same eight columns with the same types, so
every later step sees one shape. Schemas are always given, never inferred:
inference would turn card ``0001`` into the number 1 and shift timestamps
into the session time zone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.schema import RECEIPTS_SCHEMA, TABLE_SCHEMAS


# Null marker for CSV reads: an unquoted empty field takes this value and then
# reads as null, while a quoted empty field stays an empty string.
CSV_NULL_MARKER = "\u0000"


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return os.path.join(folder, f"{name}.parquet")


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to the declared types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the loyalty tables (see ``cardwise.schema``) from ``<folder>/<name>.parquet`` with its fixed schema."""
    schema = TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_receipts(
    spark: SparkSession,
    source: str,
    format: str = "parquet",
    columns: list[str] | None = None,
    **options: str,
) -> DataFrame:
    """Read receipts into the fixed eight-column schema.

    ``format`` is ``parquet``, ``csv`` or ``jdbc``. For ``jdbc`` the
    ``source`` is the table name (or a parenthesised subquery) and
    ``options`` carry ``url`` and any partitioning options
    (``partitionColumn``, ``lowerBound``, ``upperBound``, ``numPartitions``)
    needed to read in parallel. CSV is read as text with a header and cast,
    so unquoted empty fields become null, quoted empty fields stay empty
    strings, and card text stays byte for byte.
    ``columns`` keeps a subset, letting the scan prune the others.
    """
    fmt = format.lower()
    if fmt == "parquet":
        df = spark.read.schema(RECEIPTS_SCHEMA).options(**options).parquet(source)
    elif fmt == "csv":
        opts = {
            "header": "true",
            "encoding": "UTF-8",
            "multiLine": "true",
            "escape": '"',
            "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false",
            "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
            # An unquoted empty field is null and a quoted one ("") an empty
            # string: the null marker is a character text never holds.
            "nullValue": CSV_NULL_MARKER,
        }
        opts.update(options)
        df = spark.read.schema(RECEIPTS_SCHEMA).options(**opts).csv(source)
    elif fmt == "jdbc":
        opts = {"preferTimestampNTZ": "true"}
        opts.update(options)
        df = _conform(spark.read.format("jdbc").options(dbtable=source, **opts).load(), RECEIPTS_SCHEMA)
    else:
        raise ValueError(f"unsupported receipts format: {format!r}")
    df = _conform(df, RECEIPTS_SCHEMA)
    if columns is not None:
        unknown = set(columns) - set(RECEIPTS_SCHEMA.fieldNames())
        if unknown:
            raise ValueError(f"unknown receipt columns: {sorted(unknown)}")
        df = df.select(*columns)
    return df


# Reference SQL (DuckDB dialect): the stored rows, unchanged.
READ_RECEIPTS_SQL = "SELECT datetime, shop, card, bonus_earned, bonus_spent, summ, summ_with_disc, doc_id FROM receipts"
