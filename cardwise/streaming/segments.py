"""Class-change alerts: tell marketing when a customer's ABC class or campaign changes.

ABC classes are relative (a class A customer can drop to B when others
spend more), so each micro-batch of receipts is merged into the stored
per-card totals (:mod:`cardwise.plans.incremental`, keyed by the micro-batch
id) and the whole base is re-scored. The alerts of a micro-batch are the
customers whose class or campaign differs from the previous version,
including new customers; they are written under the micro-batch id, so a
replay after a restart reproduces the same alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.campaigns import campaign_expr
from cardwise.plans import incremental
from cardwise.streaming.sources import write_batch

ALERT_COLUMNS = ["card", "old_class", "new_class", "old_campaign", "new_campaign", "monetary", "recency_days"]


def class_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Customers whose class or campaign differs between two segment versions (new ones included)."""
    new = after.select("card", F.col("abc_class").alias("new_class"), campaign_expr().alias("new_campaign"), "monetary", "recency_days")
    if before is None:
        return new.select("card", F.lit(None).cast("string").alias("old_class"), "new_class",
                          F.lit(None).cast("string").alias("old_campaign"), "new_campaign", "monetary", "recency_days")
    old = before.select("card", F.col("abc_class").alias("old_class"), campaign_expr().alias("old_campaign"))
    joined = new.join(old, "card", "left")
    changed = ~F.col("old_class").eqNullSafe(F.col("new_class")) | ~F.col("old_campaign").eqNullSafe(F.col("new_campaign"))
    return joined.filter(changed).select(*ALERT_COLUMNS)


def start_class_change_alerts(stream: DataFrame, state_root: str, alerts_table: str, checkpoint: str, available_now: bool = True):
    """Merge each micro-batch into the stored totals, re-score and write the class changes."""

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        key = f"mb_{batch_id:09d}"
        incremental.apply_batch(spark, batch, key, state_root)
        before, after = incremental.segments_around(spark, state_root, key)
        write_batch(class_changes(before, after), alerts_table, batch_id)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()
