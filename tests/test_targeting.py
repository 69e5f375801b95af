"""Test mailings, budgets and exact numbering on hand-made rows."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwise import jobs
from cardwise.operators import targeting
from cardwise.operators.ranking import numbered
from cardwise.schema import MAILING_TESTS_SCHEMA, RECEIPTS_SCHEMA
from cardwise.sources.sinks import export_table

START = dt.datetime(2024, 3, 1, 10)


def test_uplift(spark):
    tested = [("m", str(i), "grow", "o", START, i >= 4) for i in range(6)] + [("m", "0", "grow", "o", START, False)]
    tested += [("m", "7", "grow", "o", START, False), ("m", "7", "grow", "o", START, True), ("m", "8", "retain", "o", START, False)]
    hour = dt.timedelta(hours=1)
    bought = [("0", START, 1000), ("0", START + hour, 50), ("0", START + 672 * hour, 30), ("1", START + 673 * hour, 1000), ("2", START + hour, None), ("4", START + hour, 10), ("7", START + hour, 9)]
    receipts = spark.createDataFrame([(t, "s", f" {c}", None, None, None, None if v is None else Decimal(v), "d") for c, t, v in bought], RECEIPTS_SCHEMA)
    found = {r.campaign: r for r in targeting.campaign_uplift(spark.createDataFrame(tested, MAILING_TESTS_SCHEMA), receipts).collect()}
    grow = found["grow"]
    assert tuple(grow)[3:9] == (4, 2, 2, 1, Decimal("80.00"), Decimal("10.00"))
    assert (grow.rate_uplift, grow.revenue_uplift) == (0, 15) and grow.rate_error == pytest.approx(math.sqrt(0.25 / 4 + 0.25 / 2))
    assert tuple(found["retain"])[3:] == (1, 0, 0, 0, 0, 0, None, None, None)


def test_paying_offers(spark):
    uplift = spark.createDataFrame(
        [("grow", "b", 10, 4.0), ("grow", "b", 30, 8.0), ("grow", "a", 5, 7.0), ("retain", "c", 9, 2.5), ("retain", "d", 9, None)],
        "campaign string, offer string, mailed long, revenue_uplift double",
    )
    log = spark.createDataFrame([(1, Decimal(2)), (1, Decimal(2)), (2, Decimal(3))], "send_id long, price decimal(8,2)")
    # Both offers to grow gain 7 a message, so the smaller text wins; 2.5 just pays for a message and earns nothing.
    assert [tuple(r) for r in targeting.paying_offers(uplift, log).collect()] == [("grow", "a", 7.0)]
    assert {r.campaign for r in targeting.paying_offers(uplift, log.limit(0)).collect()} == {"grow", "retain"}


def test_budget_goes_to_the_best_codes_first(spark):
    segments = spark.createDataFrame(
        [("1", "111", 5), ("2", "555", 1), ("3", "555", 9), ("4", "444", 9), ("5", "444", 9), ("6", "333", 99), ("7", "222", 1), ("8", "555", 99)] + [(f"9{i}", "111", 1) for i in range(9)],
        "card string, rfm_code string, monetary int",
    )
    current = segments.select("card", F.lit("p").alias("phone_hash"), (F.col("card") != "8").alias("sms_consent"))
    worth = spark.createDataFrame([("111", 0.0), ("222", -1.0), ("444", 3.0), ("555", 7.0)], "rfm_code string, expected_revenue double")
    plan = targeting.mailing_budget_plan(segments, current, worth, part=5)
    assert sorted(r.card for r in plan.collect()) == ["2", "3", "4"]
    assert targeting.mailing_budget_plan(segments, current, worth, part=1).count() == 4


def test_numbers_follow_the_whole_order(spark):
    rows = spark.range(5000).select("id", (F.col("id") % 3).alias("part"), F.floor(F.col("id") % 700 / 350).alias("tied"))
    found = numbered(rows.repartition(7), [F.col("tied").desc(), F.col("id")], by=["part"]).collect()
    for part in range(3):
        group = sorted((r for r in found if r.part == part), key=lambda r: (-r.tied, r.id))
        assert [r.number for r in group] == list(range(1, len(group) + 1))
    assert numbered(rows.limit(0), [F.col("id")]).count() == 0


def test_next_test_mailing_holds_out_a_random_fifth(spark, sf001):
    base = jobs.consented_mailing_list(spark, sf001)
    plans = [targeting.next_test_mailing(rows, name).collect() for rows, name in ((base, "a"), (base.repartition(5, "offer"), "a"), (base, "b"))]
    first, again, other = ({r.card: r.held_out for r in plan} for plan in plans)
    assert first == again and len(first) == base.count()
    for campaign in {r.campaign for r in plans[0]}:
        group = [r.held_out for r in plans[0] if r.campaign == campaign]
        assert sum(group) == len(group) // 5
    both = sum(first[card] and other[card] for card in first)
    assert 0.12 < both / sum(first.values()) < 0.28


def test_lists_have_few_files_whatever_the_number_of_tasks(spark, tmp_path):
    rows = spark.range(2000, numPartitions=40).select(F.col("id").cast("string").alias("card"), (F.col("id") % 4).alias("campaign"))
    export_table(rows, str(tmp_path / "lists"), partition_by="campaign")
    assert len([f for _, _, files in os.walk(tmp_path) for f in files if f.endswith(".csv")]) == 4
