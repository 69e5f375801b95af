"""Continuous ingestion of uploaded receipts.

The same rules as the batch ingestion (fixed schema, card status, trimmed
card, receipt date), applied to each micro-batch. Clean rows are appended to
a table partitioned by ``receipt_date`` and undated rows to a quarantine,
both through Spark's file sink, whose checkpoint and metadata log commit
each micro-batch exactly once: a restart resumes after the last committed
batch, and readers of the table see only committed files. No watermark is
set: a row uploaded days late is written like any other.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from cardwise.plans.ingest import clean_receipts, quarantined_receipts


def start_ingest(stream: DataFrame, clean_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True):
    """Start the clean and quarantine sinks; returns the two streaming queries."""
    def sink(df: DataFrame, path: str, name: str, partition_by=None):
        writer = df.writeStream.format("parquet").option("path", path).option(
            "checkpointLocation", os.path.join(checkpoint, name)
        ).outputMode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()

    clean = sink(clean_receipts(stream), clean_path, "clean", "receipt_date")
    quarantine = sink(quarantined_receipts(stream), quarantine_path, "quarantine")
    return clean, quarantine
