"""Card dimension maintenance: merge each registry export into the stored dimension.

The dimension holds every distinct registry row seen so far, in numbered
versions (``v000001``, ``v000002``, ...) under one folder; a merge adds the
export's new rows to the latest version and writes the next one. The current
row of each card is derived from them, so partial exports, repeated merges and
the order of exports change nothing. A version counts once Spark has committed
it; a half-written one is passed over, and its number is not used again.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators.registry import current_cards
from cardwise.schema import CARDS_SCHEMA

_VERSION = re.compile(r"v(\d+)")


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """Number of every version under ``root``, and whether it was committed."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return {}
    names = [s.getPath().getName() for s in fs.listStatus(path) if s.isDirectory()]
    return {int(m[1]): fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(root, n, "_SUCCESS"))) for n in names if (m := _VERSION.fullmatch(n))}


def _folder(root: str, version: int) -> str:
    return os.path.join(root, f"v{version:06d}")


def _stored_rows(spark: SparkSession, root: str, version: int) -> DataFrame:
    return spark.read.schema(CARDS_SCHEMA).parquet(_folder(root, version))


def latest_dimension(spark: SparkSession, root: str) -> DataFrame | None:
    """One current row per card of the latest committed version, or None when there is none."""
    committed = [v for v, done in _versions(spark, root).items() if done]
    return current_cards(_stored_rows(spark, root, max(committed))) if committed else None


def merge_card_dimension(spark: SparkSession, export: DataFrame, root: str) -> DataFrame:
    """Merge the export into the dimension at ``root`` and return the current row of each card.

    The current row is the one with the latest ``updated_at``; ``versions``
    counts the distinct rows seen for the card in all exports.
    """
    versions = _versions(spark, root)
    rows = export.select(*CARDS_SCHEMA.fieldNames())
    if committed := [v for v, done in versions.items() if done]:
        rows = rows.unionByName(_stored_rows(spark, root, max(committed)))
    target = max(versions, default=0) + 1
    rows.distinct().write.mode("errorifexists").parquet(_folder(root, target))
    return current_cards(_stored_rows(spark, root, target))
