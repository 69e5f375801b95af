"""Streaming per-card metrics, daily shop revenue and shared-card alerts.

Each job keeps its aggregates in Spark's checkpointed state store (no
watermark, so late rows of any age still count) and runs in update mode:
after every micro-batch the changed aggregates are written to a
batch-keyed table (see :mod:`cardwise.streaming.sources`). Whatever the
micro-batch boundaries, the latest row per key equals the batch aggregate of
all rows read.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwise.functions.cards import VALID, card_status
from cardwise.functions.dates import FIRST_VALID_DAY, calendar_date
from cardwise.operators.cards import valid_receipts
from cardwise.operators.shops import shop_directory
from cardwise.functions.shops import shop_key
from cardwise.schema import MONEY, WIDE_MONEY
from cardwise.streaming.sources import write_batch


_STATE = "spark.sql.streaming.stateStore"
_STATE_ON_DISK = {
    f"{_STATE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE}.rocksdb.boundedMemoryUsage": "true",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started inside keep their state on the executors' disks, with a fixed share of memory.

    A query that goes on from a checkpoint keeps the kind of state store it began with.
    """
    before = {name: spark.conf.get(name, None) for name in _STATE_ON_DISK}
    for name, value in _STATE_ON_DISK.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _start(agg: DataFrame, checkpoint: str, handler, available_now: bool):
    writer = agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(handler)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_customer_metrics(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep last purchase, purchase count and net spend per valid card current."""
    agg = valid_receipts(stream).groupBy("card").agg(
        F.max("datetime").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("summ_with_disc").alias("monetary"),
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "card", "last_purchase", "frequency",
            F.coalesce(F.col("monetary"), F.lit(0)).cast(MONEY).alias("monetary"),
        )
        write_batch(out, table, batch_id)

    return _start(agg, checkpoint, handler, available_now)


def start_daily_revenue(stream: DataFrame, shops: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep receipts, revenue and loyalty receipts per (pharmacy, day) current."""
    directory = shop_directory(shops)
    rows = stream.filter(F.col("datetime") >= F.lit(FIRST_VALID_DAY).cast("timestamp_ntz"))
    rows = rows.withColumn("_shop_key", shop_key("shop")).join(directory, "_shop_key", "inner")
    agg = rows.groupBy(F.col("canonical_shop").alias("shop"), calendar_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("summ_with_disc").alias("revenue"),
        F.count(F.when(card_status("card") == VALID, 1)).alias("card_receipts"),
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "shop", "day", "receipts",
            F.coalesce(F.col("revenue"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"), "card_receipts",
        )
        write_batch(out, table, batch_id)

    return _start(agg, checkpoint, handler, available_now)


def start_shared_card_alerts(
    stream: DataFrame, counts_table: str, alerts_table: str, checkpoint: str, limit: int = 20, available_now: bool = True
):
    """Count valid receipts per (card, day) and raise one alert when a count passes ``limit``.

    After each micro-batch, the changed counts are stored, and pairs above
    the limit not alerted by an earlier micro-batch are appended to the
    alert table. Replaying a micro-batch rewrites its own alerts only.

    There are nearly as many pairs as receipts, too many for memory, so that
    their counts are kept on disk.
    """
    agg = valid_receipts(stream).groupBy("card", calendar_date("datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("receipts")
    )

    def handler(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        write_batch(batch, counts_table, batch_id)
        over = batch.filter(F.col("receipts") > limit).select("card", "day", "receipts")
        spark = batch.sparkSession
        try:
            earlier = spark.read.parquet(alerts_table).filter(F.col("batch_id") < batch_id).select("card", "day")
            over = over.join(earlier, ["card", "day"], "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc) and "UNABLE_TO_INFER_SCHEMA" not in str(exc):
                raise
        write_batch(over.withColumnRenamed("receipts", "receipts_at_alert"), alerts_table, batch_id)
        batch.unpersist()

    with _state_on_disk(stream.sparkSession):
        return _start(agg, checkpoint, handler, available_now)


# Reference SQL (DuckDB dialect) of the final tables once every receipt is read.
STREAMING_DAILY_REVENUE_SQL = """
WITH dir AS (
  SELECT replace(lower(trim(shop, ' ')), 'ё', 'е') AS k, min(shop) AS canonical_shop FROM shops GROUP BY 1
)
SELECT dir.canonical_shop AS shop, CAST(r.datetime AS DATE) AS day, count(*) AS receipts,
       coalesce(sum(r.summ_with_disc), 0) AS revenue,
       count(*) FILTER (WHERE length(trim(r.card, ' ')) > 0 AND NOT regexp_matches(trim(r.card, ' '), '[^0-9]')) AS card_receipts
FROM receipts r JOIN dir ON dir.k = replace(lower(trim(r.shop, ' ')), 'ё', 'е')
WHERE r.datetime >= TIMESTAMP '2000-01-01'
GROUP BY 1, 2
"""
STREAMING_SHARED_CARD_ALERTS_SQL = """
SELECT trim(card, ' ') AS card, CAST(datetime AS DATE) AS day, count(*) AS receipts
FROM receipts
WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
GROUP BY 1, 2 HAVING count(*) > 20
"""
