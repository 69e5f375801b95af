"""Incremental segmentation: merge receipt batches into stored per-card totals.

Segments depend on per-card totals only (last purchase, purchase count, net
spend), and those totals merge by max and sums. So a new batch of uploads is
aggregated on its own, merged into the stored totals, and the base is
re-scored, without rereading the history of receipts.

State lives under one folder:

* ``totals/v<seq>-<batch id>-<tag>``: the totals after each batch;
* ``segments/<totals version>__<tag>``: the segments scored from them.

A version counts only once Spark has committed it (``_SUCCESS``). The
batch ids of committed totals versions are the committed batches: a batch
delivered again, as on replay after a stop, is skipped, while identical rows
in different batches all count. After a stop, the next call resumes from
the latest committed version; a half-written folder is ignored.
"""

from __future__ import annotations

import os
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.operators.cards import valid_receipts
from cardwise.operators.metrics import customer_totals
from cardwise.operators.scoring import DEFAULT_LEVELS, DEFAULT_SHARES, SEGMENT_COLUMNS, score_customers
from cardwise.schema import MONEY

_VERSION = re.compile(r"^v(\d{6,})-(.+)-([0-9a-f]{8})$")
_BATCH_ID = re.compile(r"^[A-Za-z0-9_.]+$")
TOTALS_COLUMNS = ["card", "last_purchase", "frequency", "monetary"]


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _complete_versions(spark: SparkSession, folder: str) -> list[tuple[int, str, str]]:
    """Committed versions under ``folder`` as (seq, batch id, folder name), oldest first."""
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m and status.isDirectory():
            done, _ = _fs(spark, os.path.join(folder, name, "_SUCCESS"))
            if fs.exists(done):
                out.append((int(m.group(1)), m.group(2), name))
    return sorted(out)


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Ids of the batches merged so far, in order."""
    return [b for _, b, _ in _complete_versions(spark, os.path.join(root, "totals"))]


def stored_totals(spark: SparkSession, root: str) -> DataFrame | None:
    versions = _complete_versions(spark, os.path.join(root, "totals"))
    if not versions:
        return None
    return spark.read.parquet(os.path.join(root, "totals", versions[-1][2])).select(*TOTALS_COLUMNS)


def merge_totals(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Stored per-card totals merged with a batch's valid receipts."""
    delta = customer_totals(valid_receipts(batch))
    if stored is None:
        return delta
    return stored.unionByName(delta).groupBy("card").agg(
        F.max("last_purchase").alias("last_purchase"),
        F.sum("frequency").cast("bigint").alias("frequency"),
        F.sum("monetary").cast(MONEY).alias("monetary"),
    )


def _scored_folders(spark: SparkSession, root: str, totals_name: str) -> list[str]:
    """Committed segment folders scored from the totals version ``totals_name``."""
    folder = os.path.join(root, "segments")
    path, fs = _fs(spark, folder)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith(totals_name + "__") and fs.exists(_fs(spark, os.path.join(folder, name, "_SUCCESS"))[0]):
            out.append(name)
    return sorted(out)


def _write_segments(spark: SparkSession, root: str, totals_name: str, levels: int, shares) -> str:
    totals = spark.read.parquet(os.path.join(root, "totals", totals_name)).select(*TOTALS_COLUMNS)
    target = os.path.join(root, "segments", f"{totals_name}__{uuid.uuid4().hex[:8]}")
    score_customers(totals, levels, shares).select(*SEGMENT_COLUMNS).write.mode("errorifexists").parquet(target)
    return target


def apply_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: str,
    root: str,
    levels: int = DEFAULT_LEVELS,
    shares=DEFAULT_SHARES,
) -> bool:
    """Merge one batch of receipts into the stored totals and rewrite the segments.

    Returns False, changing nothing, when ``batch_id`` was merged before.
    """
    if not _BATCH_ID.match(batch_id):
        raise ValueError(f"batch id must match {_BATCH_ID.pattern}: {batch_id!r}")
    resume_segments(spark, root, levels, shares)
    versions = _complete_versions(spark, os.path.join(root, "totals"))
    if batch_id in {b for _, b, _ in versions}:
        return False
    seq = versions[-1][0] + 1 if versions else 1
    name = f"v{seq:06d}-{batch_id}-{uuid.uuid4().hex[:8]}"
    merge_totals(stored_totals(spark, root), batch).write.mode("errorifexists").parquet(os.path.join(root, "totals", name))
    _write_segments(spark, root, name, levels, shares)
    return True


def resume_segments(spark: SparkSession, root: str, levels: int = DEFAULT_LEVELS, shares=DEFAULT_SHARES) -> None:
    """Score the latest committed totals if a stop came before their segments were committed."""
    totals = _complete_versions(spark, os.path.join(root, "totals"))
    if totals and not _scored_folders(spark, root, totals[-1][2]):
        _write_segments(spark, root, totals[-1][2], levels, shares)


def current_segments(spark: SparkSession, root: str) -> DataFrame:
    """The segments after the latest committed batch."""
    resume_segments(spark, root)
    totals = _complete_versions(spark, os.path.join(root, "totals"))
    if not totals:
        raise FileNotFoundError(f"no committed batches under {root}")
    latest = _scored_folders(spark, root, totals[-1][2])[-1]
    return spark.read.parquet(os.path.join(root, "segments", latest)).select(*SEGMENT_COLUMNS)


def segments_around(spark: SparkSession, root: str, batch_id: str) -> tuple[DataFrame | None, DataFrame]:
    """Segments just before and just after batch ``batch_id`` was merged."""
    resume_segments(spark, root)
    totals = _complete_versions(spark, os.path.join(root, "totals"))
    names = [n for _, b, n in totals if b == batch_id]
    if not names:
        raise KeyError(f"batch {batch_id!r} was not merged under {root}")
    idx = [n for _, _, n in totals].index(names[0])

    def scored(name: str) -> DataFrame:
        folders = _scored_folders(spark, root, name)
        if not folders:
            _write_segments(spark, root, name, DEFAULT_LEVELS, DEFAULT_SHARES)
            folders = _scored_folders(spark, root, name)
        return spark.read.parquet(os.path.join(root, "segments", folders[-1])).select(*SEGMENT_COLUMNS)

    before = scored(totals[idx - 1][2]) if idx > 0 else None
    return before, scored(names[0])
