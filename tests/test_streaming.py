"""Streaming jobs over uploads made up here: late rows, restarts, repeated batches and alerts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cardwise.schema import RECEIPTS_SCHEMA
from cardwise.streaming import metrics, segments
from cardwise.streaming.sources import latest_per_key, receipt_stream, run_until_idle, write_batch

DAY = dt.datetime(2024, 5, 1, 12)


def _upload(spark, folder, *rows):
    receipts = [(at, "shop", card, None, None, None, Decimal(amount), "1") for at, card, amount in rows]
    spark.createDataFrame(receipts, RECEIPTS_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_customer_metrics_count_late_rows_once_across_restarts(spark, tmp_path):
    uploads, table, checkpoint = (str(tmp_path / n) for n in ("uploads", "metrics", "checkpoint"))
    late = DAY - dt.timedelta(days=400)
    for rows in ([(DAY, "1", 10), (DAY, "2", 5)], [(late, "1", 7), (DAY, "x", 9)], []):
        if rows:
            _upload(spark, uploads, *rows)
        run_until_idle(metrics.start_customer_metrics(receipt_stream(spark, uploads), table, checkpoint))
    current = latest_per_key(spark, table, ["card"], ["last_purchase", "frequency", "monetary"])
    assert {tuple(r) for r in current.collect()} == {("1", DAY, 2, Decimal(17)), ("2", DAY, 1, Decimal(5))}


def test_a_batch_written_again_replaces_itself(spark, tmp_path):
    table = str(tmp_path / "table")
    for batch, value in ((0, 1), (1, 2), (1, 3)):
        write_batch(spark.createDataFrame([("a", value)], "k string, v int"), table, batch)
    assert spark.read.parquet(table).count() == 2
    assert latest_per_key(spark, table, ["k"], ["v"]).collect() == [("a", 3)]


def test_class_change_alerts_name_the_customers_who_moved(spark, tmp_path):
    uploads, state, alerts, checkpoint = (str(tmp_path / n) for n in ("uploads", "state", "alerts", "checkpoint"))
    # Ten customers spend 10 to 100: two are in class A, three in B. Then the smallest spends most.
    for rows in ([(DAY, str(i), 10 * i) for i in range(1, 11)], [(DAY, "1", 1000)], []):
        if rows:
            _upload(spark, uploads, *rows)
        run_until_idle(segments.start_class_change_alerts(receipt_stream(spark, uploads), state, alerts, checkpoint))
    first, second = ([r for r in spark.read.parquet(alerts).collect() if r.batch_id == b] for b in (0, 1))
    assert {r.card for r in first} == {str(i) for i in range(1, 11)} and all(r.old_class is None for r in first)
    moved = {r.card: (r.old_class, r.new_class) for r in second if r.old_class != r.new_class}
    assert moved == {"1": ("C", "A"), "9": ("A", "B"), "6": ("B", "C")}
    assert all((r.old_class, r.old_campaign) != (r.new_class, r.new_campaign) for r in second)


def test_shared_cards_are_alerted_once_with_counts_kept_on_disk(spark, tmp_path):
    uploads, counts, alerts, checkpoint = (str(tmp_path / n) for n in ("uploads", "counts", "alerts", "checkpoint"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    # The house card passes two receipts in the first upload and goes on buying; the others never do.
    for rows in ([(DAY, "1", 1)] * 3 + [(DAY, "2", 1)], [(DAY, "1", 1), (DAY, "2", 1)]):
        _upload(spark, uploads, *rows)
        query = metrics.start_shared_card_alerts(receipt_stream(spark, uploads), counts, alerts, checkpoint, limit=2)
        run_until_idle(query)
        assert any(name.startswith("rocksdb") for name in query.lastProgress["stateOperators"][0]["customMetrics"])
    assert spark.conf.get(provider) == before
    assert [tuple(r) for r in spark.read.parquet(alerts).select("card", "day", "receipts_at_alert").collect()] == [("1", DAY.date(), 3)]
    current = latest_per_key(spark, counts, ["card", "day"], ["receipts"], among=spark.read.parquet(alerts))
    assert [tuple(r) for r in current.collect()] == [("1", DAY.date(), 4)]
