"""Stored tables across reruns: replaced targets, empty results, version numbers, merged exports."""

from __future__ import annotations

import datetime as dt
import os

from cardwise.operators.registry import current_cards
from cardwise.plans import incremental, ingest, registry
from cardwise.schema import CARDS_SCHEMA, RECEIPTS_SCHEMA
from cardwise.sources import export_table


def _receipts(spark, *rows):
    return spark.createDataFrame([(at, "shop", card, None, None, None, None, "1") for at, card in rows], RECEIPTS_SCHEMA)


def test_export_replaces_all_folders_under_dynamic_overwrite(spark, tmp_path):
    target = str(tmp_path / "lists")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        for campaigns in (["grow", "retain"], ["grow"]):
            export_table(spark.createDataFrame([(c, "x") for c in campaigns], "campaign string, card string"), target, partition_by="campaign")
    finally:
        spark.conf.unset("spark.sql.sources.partitionOverwriteMode")
    assert [f for f in os.listdir(target) if f.startswith("campaign=")] == ["campaign=grow"]


def test_ingest_of_undated_receipts_gives_an_empty_table(spark, tmp_path):
    clean = ingest.ingest_receipts(spark, _receipts(spark, (None, "1"), (None, None)), str(tmp_path / "clean"), str(tmp_path / "bad"))
    assert clean.columns == ingest.CLEAN_COLUMNS and clean.count() == 0
    assert spark.read.parquet(str(tmp_path / "bad")).count() == 2


def test_batches_count_beyond_six_digits(spark, tmp_path):
    root = str(tmp_path)
    at = dt.datetime(2024, 1, 1)
    incremental.apply_batch(spark, _receipts(spark, (at, "1")), "first", root)
    (name,) = os.listdir(tmp_path / "totals")
    os.rename(tmp_path / "totals" / name, tmp_path / "totals" / name.replace("v000001", "v999999"))
    assert incremental.apply_batch(spark, _receipts(spark, (at, "1")), "second", root)
    assert incremental.apply_batch(spark, _receipts(spark, (at, "1")), "third", root)
    assert incremental.committed_batches(spark, root) == ["first", "second", "third"]
    assert incremental.current_segments(spark, root).first()["frequency"] == 3


def test_card_dimension_merges_repeated_partial_and_interrupted_exports(spark, tmp_path):
    root = str(tmp_path)
    rows = [("1", None, "a", "p", consent, 1980, dt.datetime(2024, 1, day)) for day, consent in ((1, True), (2, False), (3, True))]
    whole, partial = spark.createDataFrame(rows[:2], CARDS_SCHEMA), spark.createDataFrame(rows[2:], CARDS_SCHEMA)
    first = registry.merge_card_dimension(spark, whole, root).collect()
    assert registry.merge_card_dimension(spark, whole, root).collect() == first == current_cards(whole).collect()
    os.makedirs(tmp_path / "v000003")  # a write that never ended
    os.makedirs(tmp_path / "v999999")
    (merged,) = registry.merge_card_dimension(spark, partial, root).collect()
    assert (merged["versions"], merged["updated_at"]) == (3, dt.datetime(2024, 1, 3))
    assert registry.latest_dimension(spark, root).collect() == [merged]


def test_quality_counts_stay_beside_the_loaded_table(spark, tmp_path):
    root = str(tmp_path)
    for load, rows in (("a", 1), ("b", 2), ("b", 3)):
        ingest.report_load(spark.createDataFrame([("refund", rows)], "check string, rows long"), root, load)
    stored = spark.read.parquet(f"{root}/quality").select("load_id", "rows").collect()
    assert sorted(map(tuple, stored)) == [("a", 1), ("b", 3)]
