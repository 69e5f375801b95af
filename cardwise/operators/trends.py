"""Time views of the receipts: seasonality, load, cohorts and repeat purchases.

Per-customer time work starts from compact bases, one row per
``(card, month)`` or ``(card, day)``, built by aggregation (partial
aggregation first, so a very active card does not skew a task). Windows then
run per card over at most one row per month or day of the history. Tables
with one row per month are small and are finished with plain windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.functions.cards import VALID, card_key, card_status
from cardwise.functions.dates import calendar_date, month_start
from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import share, with_constants
from cardwise.schema import MONEY, WIDE_MONEY


def customer_monthly_spend(receipts: DataFrame) -> DataFrame:
    """One row per (valid card, month): receipts, net spend and last purchase that month."""
    return (
        valid_receipts(receipts)
        .groupBy("card", month_start("datetime").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("receipts"),
            F.coalesce(F.sum("summ_with_disc"), F.lit(0).cast(MONEY)).cast(MONEY).alias("spend"),
            F.max("datetime").alias("last_purchase"),
        )
    )


def card_days(receipts: DataFrame) -> DataFrame:
    """Distinct (valid card, calendar day) pairs."""
    return valid_receipts(receipts).select("card", calendar_date("datetime").alias("day")).distinct()


def seasonal_revenue(receipts: DataFrame) -> DataFrame:
    """Monthly receipts, revenue, loyalty receipts, customers and the ratio to the same month a year earlier."""
    dated = receipts.filter(F.col("datetime").isNotNull())
    valid = card_status("card") == VALID
    per_card = dated.groupBy(month_start("datetime").alias("month"), F.when(valid, card_key("card")).alias("card")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("summ_with_disc").alias("_revenue"),
    )
    monthly = per_card.groupBy("month").agg(
        F.sum("_rows").cast("bigint").alias("receipts"),
        F.sum("_revenue").cast(WIDE_MONEY).alias("revenue"),
        F.sum(F.when(F.col("card").isNotNull(), F.col("_rows"))).alias("card_receipts"),
        F.count("card").cast("bigint").alias("customers"),
    )
    # Each month is also handed to the same month a year later, where grouping
    # brings the two together without a second pass over the receipts.
    own = F.struct("month", F.struct(*monthly.columns[1:]).alias("own"), F.lit(None).cast(WIDE_MONEY).alias("earlier"))
    later = F.struct(F.add_months("month", 12).alias("month"), F.lit(None).cast(T.StructType(monthly.schema.fields[1:])).alias("own"), F.col("revenue").alias("earlier"))
    paired = monthly.select(F.inline(F.array(own, later))).groupBy("month").agg(F.max("own").alias("own"), F.max("earlier").alias("_prev"))
    return paired.filter(F.col("own").isNotNull()).select("month", "own.*", "_prev").select(
        "month",
        "receipts",
        "revenue",
        F.coalesce("card_receipts", F.lit(0)).cast("bigint").alias("card_receipts"),
        "customers",
        F.when(F.col("_prev") != 0, share(F.col("revenue"), F.col("_prev"))).alias("yoy_ratio"),
    )


def weekday_hour_load(receipts: DataFrame) -> DataFrame:
    """Receipts and revenue by weekday (1 = Monday) and hour of the stored time."""
    dated = receipts.filter(F.col("datetime").isNotNull())
    grouped = dated.groupBy(
        (F.weekday(calendar_date("datetime")) + 1).cast("int").alias("weekday"),
        F.hour("datetime").cast("int").alias("hour"),
    ).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.sum("summ_with_disc").cast(WIDE_MONEY).alias("revenue"),
        F.count("summ_with_disc").alias("_amounts"),
    )
    return grouped.select(
        "weekday", "hour", "receipts", "revenue",
        F.when(F.col("_amounts") > 0, share(F.col("revenue"), F.col("_amounts"))).alias("avg_receipt"),
    )


def cohort_retention(receipts: DataFrame) -> DataFrame:
    """Share of each first-purchase-month cohort still buying in each later month."""
    months = customer_monthly_spend(receipts).select("card", "month")
    per_card = Window.partitionBy("card")
    offsets = months.withColumn("cohort_month", F.min("month").over(per_card)).select(
        "cohort_month",
        (F.months_between("month", "cohort_month")).cast("int").alias("month_offset"),
    )
    active = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    # Every cohort member has exactly one row at offset 0.
    sizes = active.filter(F.col("month_offset") == 0).select("cohort_month", F.col("active_customers").alias("cohort_size"))
    return active.join(sizes, "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size",
        share(F.col("active_customers"), F.col("cohort_size")).alias("retention"),
    )


def purchase_gaps(receipts: DataFrame) -> DataFrame:
    """Per customer: purchase days, the last of them, and mean, median and largest gap in days (null after one day)."""
    ordered = Window.partitionBy("card").orderBy("day")
    gaps = card_days(receipts).withColumn("gap", F.datediff("day", F.lag("day").over(ordered)))
    return gaps.groupBy("card").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.max("day").alias("last_purchase_day"),
        share(F.datediff(F.max("day"), F.min("day")), F.count(F.lit(1)) - 1).alias("mean_gap_days"),
        F.median("gap").alias("median_gap_days"),
        F.max("gap").alias("max_gap_days"),
    )


def interpurchase_interval(receipts: DataFrame) -> DataFrame:
    """Per repeat customer: purchase days, mean, median and largest gap in days between them."""
    return purchase_gaps(receipts).filter(F.col("purchase_days") >= 2).select(
        "card",
        F.col("purchase_days").cast("bigint").alias("purchase_days"),
        "mean_gap_days",
        F.col("median_gap_days").cast("double").alias("median_gap_days"),
        F.col("max_gap_days").cast("int").alias("max_gap_days"),
    )


def first_purchases(receipts: DataFrame) -> DataFrame:
    """(card, first, second): each customer's first two purchase days; ``second`` is null until they return."""
    days = card_days(receipts)
    per_card = Window.partitionBy("card")
    firsts = days.withColumn("_first", F.min("day").over(per_card))
    return firsts.groupBy("card").agg(
        F.min("_first").alias("first"),
        F.min(F.when(F.col("day") > F.col("_first"), F.col("day"))).alias("second"),
    )


def second_purchase_conversion(receipts: DataFrame) -> DataFrame:
    """Per first-purchase month: new customers and how many returned on another day within 30 and 90 days."""
    per_customer = first_purchases(receipts)
    gap = F.datediff("second", "first")
    return (
        per_customer.groupBy(F.trunc("first", "month").alias("first_month"))
        .agg(
            F.count(F.lit(1)).alias("new_customers"),
            F.count(F.when(gap <= 30, 1)).alias("within_30"),
            F.count(F.when(gap <= 90, 1)).alias("within_90"),
        )
        .withColumn("share_90", share(F.col("within_90"), F.col("new_customers")))
    )


def second_purchase_timing(receipts: DataFrame, customers: DataFrame) -> DataFrame:
    """Per first-purchase month, on which day new customers return, and the share still without a second purchase day.

    Customers who have not returned count among those waiting for as long as
    they could be watched, up to the latest purchase date in ``customers``.
    ``not_returned`` is the product of the shares that stayed away on each day.
    """
    today = customers.agg(F.max(calendar_date("last_purchase")).alias("_today"))
    watched = with_constants(first_purchases(receipts), today)
    days = watched.groupBy(
        F.trunc("first", "month").alias("first_month"), F.datediff(F.coalesce("second", "_today"), "first").alias("day")
    ).agg(F.count(F.lit(1)).alias("_leave"), F.count("second").alias("returned"))
    # At most one row per month and day of the history from here on.
    from_then = Window.partitionBy("first_month").orderBy(F.col("day").desc())
    so_far = Window.partitionBy("first_month").orderBy("day")
    curve = days.withColumn("waiting", F.sum("_leave").over(from_then)).filter("returned > 0")
    stayed = F.product(1 - F.col("returned") / F.col("waiting")).over(so_far)
    return curve.select("first_month", "day", "waiting", "returned", stayed.alias("not_returned"))


def bonus_liability_monthly(receipts: DataFrame) -> DataFrame:
    """Monthly bonus points credited and redeemed on valid cards, with the running balance owed.

    The running balance is a window over the monthly table, one row per
    month of history.
    """
    monthly = (
        valid_receipts(receipts)
        .groupBy(month_start("datetime").alias("month"))
        .agg(
            F.coalesce(F.sum("bonus_earned"), F.lit(0)).cast(WIDE_MONEY).alias("earned"),
            F.coalesce(F.sum("bonus_spent"), F.lit(0)).cast(WIDE_MONEY).alias("spent"),
        )
    )
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("outstanding", F.sum(F.col("earned") - F.col("spent")).over(upto).cast(WIDE_MONEY))


# Reference SQL (DuckDB dialect) of the queries in this module.
_V = """v AS (
  SELECT trim(card, ' ') AS card, datetime, summ_with_disc, bonus_earned, bonus_spent FROM receipts
  WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
)"""
_ST = (
    "CASE WHEN card IS NULL OR length(trim(card, ' ')) = 0 THEN 'missing' "
    "WHEN regexp_matches(trim(card, ' '), '[^0-9]') THEN 'offline' ELSE 'valid' END"
)
CUSTOMER_MONTHLY_SPEND_SQL = f"""WITH {_V}
SELECT card, CAST(date_trunc('month', datetime) AS DATE) AS month, count(*) AS receipts,
       coalesce(sum(summ_with_disc), 0) AS spend, max(datetime) AS last_purchase
FROM v GROUP BY 1, 2
"""
SEASONAL_REVENUE_SQL = f"""
WITH r AS (SELECT *, {_ST} AS st, CAST(date_trunc('month', datetime) AS DATE) AS month FROM receipts WHERE datetime IS NOT NULL),
m AS (SELECT month, count(*) AS receipts, sum(summ_with_disc) AS revenue,
             count(*) FILTER (WHERE st = 'valid') AS card_receipts,
             count(DISTINCT CASE WHEN st = 'valid' THEN trim(card, ' ') END) AS customers
      FROM r GROUP BY month)
SELECT m.month, m.receipts, m.revenue, m.card_receipts, m.customers,
       CASE WHEN p.revenue <> 0 THEN CAST(m.revenue AS DOUBLE) / CAST(p.revenue AS DOUBLE) END AS yoy_ratio
FROM m LEFT JOIN m p ON p.month = m.month - INTERVAL 1 YEAR
"""
WEEKDAY_HOUR_LOAD_SQL = """
SELECT CAST(isodow(datetime) AS INTEGER) AS weekday, CAST(hour(datetime) AS INTEGER) AS hour,
       count(*) AS receipts, sum(summ_with_disc) AS revenue,
       CASE WHEN count(summ_with_disc) > 0 THEN CAST(sum(summ_with_disc) AS DOUBLE) / count(summ_with_disc) END AS avg_receipt
FROM receipts WHERE datetime IS NOT NULL GROUP BY 1, 2
"""
COHORT_RETENTION_SQL = f"""WITH {_V},
m AS (SELECT DISTINCT card, CAST(date_trunc('month', datetime) AS DATE) AS month FROM v),
c AS (SELECT card, min(month) AS cohort_month FROM m GROUP BY card),
a AS (SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS month_offset, count(*) AS active_customers
      FROM m JOIN c USING (card) GROUP BY 1, 2),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY 1)
SELECT cohort_month, month_offset, active_customers, cohort_size, active_customers / cohort_size AS retention
FROM a JOIN s USING (cohort_month)
"""
INTERPURCHASE_INTERVAL_SQL = f"""WITH {_V},
d AS (SELECT DISTINCT card, CAST(datetime AS DATE) AS day FROM v),
g AS (SELECT card, day, day - lag(day) OVER (PARTITION BY card ORDER BY day) AS gap FROM d)
SELECT card, count(*) AS purchase_days,
       CAST(max(day) - min(day) AS DOUBLE) / (count(*) - 1) AS mean_gap_days,
       median(gap) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY card HAVING count(*) >= 2
"""
SECOND_PURCHASE_CONVERSION_SQL = f"""WITH {_V},
d AS (SELECT DISTINCT card, CAST(datetime AS DATE) AS day FROM v),
f AS (SELECT card, min(day) AS first FROM d GROUP BY card),
s AS (SELECT f.card, f.first, min(d.day) FILTER (WHERE d.day > f.first) AS second FROM f JOIN d USING (card) GROUP BY 1, 2)
SELECT CAST(date_trunc('month', first) AS DATE) AS first_month, count(*) AS new_customers,
       count(*) FILTER (WHERE second - first <= 30) AS within_30,
       count(*) FILTER (WHERE second - first <= 90) AS within_90,
       count(*) FILTER (WHERE second - first <= 90) / count(*) AS share_90
FROM s GROUP BY 1
"""
SECOND_PURCHASE_TIMING_SQL = f"""WITH {_V},
d AS (SELECT DISTINCT card, CAST(datetime AS DATE) AS day FROM v),
f AS (SELECT card, min(day) AS first FROM d GROUP BY card),
s AS (SELECT f.card, f.first, min(d.day) FILTER (WHERE d.day > f.first) AS second FROM f JOIN d USING (card) GROUP BY 1, 2),
c AS (SELECT CAST(date_trunc('month', first) AS DATE) AS first_month, second - first AS gap, (SELECT max(day) FROM d) - first AS watched FROM s),
r AS (SELECT first_month, gap AS day, count(*) AS returned FROM c WHERE gap IS NOT NULL GROUP BY 1, 2),
w AS (SELECT r.first_month, r.day, r.returned, count(*) AS waiting
      FROM r JOIN c ON c.first_month = r.first_month AND c.watched >= r.day AND (c.gap IS NULL OR c.gap >= r.day) GROUP BY 1, 2, 3)
SELECT first_month, CAST(day AS INTEGER) AS day, waiting, returned,
       (SELECT product(1 - x.returned / x.waiting) FROM w x WHERE x.first_month = w.first_month AND x.day <= w.day) AS not_returned
FROM w
"""
BONUS_LIABILITY_MONTHLY_SQL = f"""WITH {_V},
m AS (SELECT CAST(date_trunc('month', datetime) AS DATE) AS month,
             coalesce(sum(bonus_earned), 0) AS earned, coalesce(sum(bonus_spent), 0) AS spent
      FROM v GROUP BY 1)
SELECT month, earned, spent, sum(earned - spent) OVER (ORDER BY month) AS outstanding FROM m
"""
