"""Physical plans: no Python in the hot path, no single-task windows, pruned scans."""

from __future__ import annotations

import json

import pytest

from cardwise import jobs
from cardwise.operators import scoring
from cardwise.sources.readers import read_table

# Jobs whose windows must all be partitioned (they range over customer-sized data).
PARTITIONED_WINDOW_JOBS = [
    "segment_customers",
    "rfm_scores",
    "score_cutpoints",
    "rfm_tiers",
    "abc_by_revenue_share",
    "monthly_segment_snapshots",
    "interpurchase_interval",
    "cohort_retention",
    "second_purchase_conversion",
    "home_shop",
]


def _nodes(df):
    return json.loads(df._jdf.queryExecution().sparkPlan().toJSON())


@pytest.mark.parametrize("name", PARTITIONED_WINDOW_JOBS)
def test_windows_are_partitioned_and_no_python(spark, sf001, name):
    nodes = _nodes(getattr(jobs, name)(spark, sf001))
    classes = {n["class"].rsplit(".", 1)[-1] for n in nodes}
    assert not {c for c in classes if "Python" in c}, classes
    for n in nodes:
        if n["class"].endswith("WindowExec") and not n["partitionSpec"]:
            # Allowed only over per-range totals: at most one row per value range.
            assert "_bucket" in json.dumps(n["orderSpec"]), f"{name}: window without a partition key"


def test_segmentation_scans_only_needed_columns(spark, sf001):
    df = scoring.segment_customers(read_table(spark, sf001, "receipts"))
    scans = [n for n in _nodes(df) if n["class"].endswith("FileSourceScanExec")]
    assert scans
    for s in scans:
        fields = {f["name"] for f in s["requiredSchema"]["fields"]} if isinstance(s["requiredSchema"], dict) else set()
        if fields:
            assert fields <= {"datetime", "card", "summ_with_disc"}, fields


def _executed_scans(df) -> list[tuple[str, int]]:
    """(path, rows read) of every distinct file scan that ran for ``df``.

    Walks the executed plan through adaptive query stages, reused exchanges
    and subqueries; a reused exchange leads back to the one scan it reuses.
    """
    ident = df.sparkSession._jvm.java.lang.System.identityHashCode
    seen, scans = set(), {}
    todo = [df._jdf.queryExecution().executedPlan()]
    while todo:
        node = todo.pop()
        key = ident(node)
        if key in seen:
            continue
        seen.add(key)
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            todo.append(node.executedPlan())
            continue
        if kind.endswith("QueryStageExec"):
            todo.append(node.plan())
            continue
        if kind in ("ReusedExchangeExec", "ReusedSubqueryExec"):
            todo.append(node.child())
            continue
        if kind == "FileSourceScanExec":
            rows = node.metrics().get("numOutputRows").get().value()
            scans[key] = (node.relation().location().rootPaths().head().toString(), rows)
        for nodes in (node.children(), node.subqueries()):
            it = nodes.iterator()
            while it.hasNext():
                todo.append(it.next())
    return list(scans.values())


def test_segmentation_reads_receipts_once(spark, sf001):
    df = scoring.segment_customers(read_table(spark, sf001, "receipts"))
    df.collect()
    scans = _executed_scans(df)
    assert len(scans) == 1, scans
    assert scans[0][0].endswith("receipts.parquet") and scans[0][1] > 0, scans


# Jobs over segments, customer totals or histories, which are stored in one pass
# over the receipts, and how many further passes their own detail takes.
FURTHER_PASSES = {
    "rfm_tiers": 0,
    "rfm_code": 0,
    "assign_campaigns": 0,
    "rf_grid": 0,
    "rfm_summary": 0,
    "abc_summary": 0,
    "campaign_summary": 0,
    "reachable_audience": 0,
    "unregistered_buyers": 0,
    "targeted_mailing_cost": 0,
    "top_customers": 0,
    "approx_rfm_scores": 0,
    "city_summary": 1,  # receipts by shop
    "rfm_by_home_shop": 1,  # receipts by shop
    "bonus_by_segment": 1,  # bonus points
    "refund_summary": 1,  # refunds
    "seasonal_revenue": 1,  # its only pass
    "next_purchase_forecast": 0,
    "segment_migration": 0,
    "monthly_segment_snapshots": 0,
    "rfm_code_transitions": 0,
}


@pytest.mark.parametrize("name", FURTHER_PASSES)
def test_passes_over_receipts(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    df.collect()
    scans = [path for path, _ in _executed_scans(df) if path.endswith("receipts.parquet")]
    assert len(scans) == FURTHER_PASSES[name], scans


@pytest.mark.parametrize("name", ["monthly_segment_snapshots", "segment_migration", "rfm_code_transitions"])
def test_snapshots_join_on_keys_only(spark, sf001, name):
    classes = {n["class"].rsplit(".", 1)[-1] for n in _nodes(getattr(jobs, name)(spark, sf001))}
    assert not classes & {"BroadcastNestedLoopJoinExec", "CartesianProductExec"}, classes


def test_constants_attach_without_a_join(spark):
    from pyspark.sql import functions as F

    from cardwise.operators.common import with_constants

    rows = spark.createDataFrame([(1, 10), (2, None), (3, 30)], "k int, v int")
    totals = rows.agg(F.sum("v").alias("total"), F.max("k").alias("top"))
    out = with_constants(rows, totals)
    assert out.columns == ["k", "v", "total", "top"]
    assert sorted(tuple(r) for r in out.collect()) == [(1, 10, 40, 3), (2, None, 40, 3), (3, 30, 40, 3)]
    classes = {n["class"].rsplit(".", 1)[-1] for n in _nodes(out)}
    assert not {c for c in classes if "Join" in c or "Cartesian" in c}, classes

    # An all-null aggregate gives nulls; an empty frame stays empty.
    nulls = rows.filter(F.col("v").isNull()).agg(F.sum("v").alias("total"))
    assert [r["total"] for r in with_constants(rows, nulls).collect()] == [None, None, None]
    empty = rows.filter(F.lit(False))
    assert with_constants(empty, totals).count() == 0
