"""Summaries for the analysts' spreadsheet.

Each summary groups the scored customers by one dimension (RFM code, ABC
class, campaign) and reports size and value: customers, receipts, revenue,
their shares of the whole base, the average receipt and the average recency.
The grouped tables have at most 125 rows, so totals are taken with one-row
aggregates broadcast back. ``segmentation_report`` stacks the three into
one long table keyed by ``(dimension, value)`` from a single pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.campaigns import CAMPAIGN_SQL_EXPR, with_campaign
from cardwise.operators.common import share, with_constants
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.schema import WIDE_MONEY

REPORT_COLUMNS = [
    "customers",
    "receipts",
    "revenue",
    "customer_share",
    "revenue_share",
    "avg_receipt",
    "avg_recency_days",
]


def _summarise(long: DataFrame, keys: list[str]) -> DataFrame:
    """Group ``long`` (one row per customer and key) and add shares of the base."""
    grouped = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("frequency").cast("bigint").alias("receipts"),
        F.sum("monetary").cast(WIDE_MONEY).alias("revenue"),
        F.avg("recency_days").cast("double").alias("avg_recency_days"),
    )
    # Totals per dimension: within a dimension every customer appears once.
    tkeys = [k for k in keys if k == "dimension"]
    totals = grouped.groupBy(*tkeys).agg(
        F.sum("customers").alias("_all_customers"), F.sum("revenue").alias("_all_revenue")
    )
    joined = grouped.join(F.broadcast(totals), tkeys) if tkeys else with_constants(grouped, totals)
    return joined.select(
        *keys,
        "customers",
        "receipts",
        "revenue",
        share(F.col("customers"), F.col("_all_customers")).alias("customer_share"),
        F.when(F.col("_all_revenue") != 0, share(F.col("revenue"), F.col("_all_revenue"))).alias("revenue_share"),
        share(F.col("revenue"), F.col("receipts")).alias("avg_receipt"),
        "avg_recency_days",
    )


def rfm_summary(scored: DataFrame) -> DataFrame:
    """Size and value of each occupied RFM code (at most 125 rows)."""
    return _summarise(scored, ["rfm_code"])


def abc_summary(scored: DataFrame) -> DataFrame:
    """Size and value of classes A, B and C."""
    return _summarise(scored, ["abc_class"])


def campaign_summary(assigned: DataFrame) -> DataFrame:
    """Reach and value of each campaign; the ``none`` row is the messages saved."""
    return _summarise(assigned, ["campaign"])


def segmentation_report(scored: DataFrame, active_from: int = 3) -> DataFrame:
    """RFM-code, ABC-class and campaign summaries stacked as ``(dimension, value, ...)``.

    Each customer row is expanded into three (one per dimension) before a
    single grouped aggregation, so the segments are read once.
    """
    assigned = with_campaign(scored, active_from)
    dims = F.array(
        F.struct(F.lit("rfm_code").alias("dimension"), F.col("rfm_code").alias("value")),
        F.struct(F.lit("abc_class").alias("dimension"), F.col("abc_class").alias("value")),
        F.struct(F.lit("campaign").alias("dimension"), F.col("campaign").alias("value")),
    )
    long = assigned.select("frequency", "monetary", "recency_days", F.inline(dims))
    return _summarise(long, ["dimension", "value"])


def rf_grid(scored: DataFrame) -> DataFrame:
    """Recency-by-frequency heat map: customers, mean spend and class A share per cell."""
    return scored.groupBy("r_score", "f_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg(F.col("monetary").cast("double")).alias("avg_monetary"),
        F.avg(F.when(F.col("abc_class") == "A", 1.0).otherwise(0.0)).alias("a_share"),
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
SEGMENTATION_REPORT_SQL = f"""
WITH s AS (SELECT *, {CAMPAIGN_SQL_EXPR} AS campaign FROM ({SEGMENT_CUSTOMERS_SQL})),
l AS (
  SELECT 'rfm_code' AS dimension, rfm_code AS value, frequency, monetary, recency_days FROM s
  UNION ALL SELECT 'abc_class', abc_class, frequency, monetary, recency_days FROM s
  UNION ALL SELECT 'campaign', campaign, frequency, monetary, recency_days FROM s
), g AS (
  SELECT dimension, value, count(*) AS customers, sum(frequency) AS receipts,
         sum(monetary) AS revenue, avg(recency_days) AS avg_recency_days
  FROM l GROUP BY dimension, value
), t AS (SELECT dimension, sum(customers) AS tc, sum(revenue) AS tr FROM g GROUP BY dimension)
SELECT g.dimension, g.value, customers, receipts, revenue,
       customers / tc AS customer_share,
       CASE WHEN tr <> 0 THEN revenue / tr END AS revenue_share,
       CASE WHEN receipts <> 0 THEN revenue / receipts END AS avg_receipt,
       avg_recency_days
FROM g JOIN t USING (dimension)
"""

RF_GRID_SQL = f"""
SELECT r_score, f_score, count(*) AS customers, avg(CAST(monetary AS DOUBLE)) AS avg_monetary,
       avg(CASE WHEN abc_class = 'A' THEN 1.0 ELSE 0.0 END) AS a_share
FROM ({SEGMENT_CUSTOMERS_SQL}) GROUP BY r_score, f_score
"""


def _one_dimension_sql(dimension: str) -> str:
    return f"""
SELECT value AS {dimension}, customers, receipts, revenue, customer_share, revenue_share, avg_receipt, avg_recency_days
FROM ({SEGMENTATION_REPORT_SQL}) WHERE dimension = '{dimension}'
"""


RFM_SUMMARY_SQL = _one_dimension_sql("rfm_code")
ABC_SUMMARY_SQL = _one_dimension_sql("abc_class")
CAMPAIGN_SUMMARY_SQL = _one_dimension_sql("campaign")
