"""Segmentation as of past dates.

A snapshot segments the base as it stood on a date: receipts dated later are
ignored and recency counts to that date. Several snapshots come from one
compact history per card (one row per month or day with purchases). Running
totals turn each history row into the card's state until its next row, and
that state is given the snapshot dates that fall in between. Receipts are
read once whatever the number of dates, and nothing is joined. Ranking then
runs per snapshot date with the same exact distributed method as the current
segmentation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.dates import calendar_date
from cardwise.operators.campaigns import CAMPAIGN_SQL_EXPR, campaign_expr
from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import share, with_constants
from cardwise.operators.scoring import (
    DEFAULT_LEVELS,
    DEFAULT_SHARES,
    SEGMENT_COLUMNS,
    _segments_sql,
    score_customers,
    segment_customers,
)
from cardwise.operators.trends import customer_monthly_spend
from cardwise.schema import MONEY, WIDE_MONEY
from cardwise.session import checkpoint_root

DEFAULT_AS_OF = "2024-06-30"


def segment_as_of(receipts: DataFrame, as_of=DEFAULT_AS_OF, levels: int = DEFAULT_LEVELS) -> DataFrame:
    """Segments as they stood on ``as_of``: later receipts ignored, recency counted to it."""
    return segment_customers(receipts, as_of=as_of, levels=levels)


def daily_history(receipts: DataFrame) -> DataFrame:
    """One row per (valid card, day): last purchase time, receipts and net spend that day."""
    return valid_receipts(receipts).groupBy("card", calendar_date("datetime").alias("day")).agg(
        F.max("datetime").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("summ_with_disc").alias("monetary"),
    )


def monthly_history(receipts: DataFrame) -> DataFrame:
    """One row per (valid card, month) with ``day`` the month's last day."""
    return valid_receipts(receipts).groupBy("card", F.last_day(calendar_date("datetime")).alias("day")).agg(
        F.max("datetime").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum("summ_with_disc").alias("monetary"),
    )


def totals_as_of(history: DataFrame, dates: str = "_dates") -> DataFrame:
    """Totals of every card at every date of the array column ``dates`` by which it had bought.

    Each row of the history stands from its day until the card's next one, so
    every date falls to exactly one row of a card.
    """
    in_order = Window.partitionBy("card").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    states = history.select(
        "card",
        "day",
        dates,
        F.lead("day").over(in_order).alias("_next"),
        F.max("last_purchase").over(so_far).alias("last_purchase"),
        F.sum("frequency").over(so_far).cast("bigint").alias("frequency"),
        F.coalesce(F.sum("monetary").over(so_far), F.lit(0)).cast(MONEY).alias("monetary"),
    )
    standing = F.filter(dates, lambda d: (d >= F.col("day")) & (F.col("_next").isNull() | (d < F.col("_next"))))
    return states.select(F.explode(standing).alias("as_of"), "card", "last_purchase", "frequency", "monetary")


def segment_snapshots(
    receipts: DataFrame,
    dates: list | DataFrame,
    levels: int = DEFAULT_LEVELS,
    shares=DEFAULT_SHARES,
) -> DataFrame:
    """Segments at each date in ``dates`` (a list, or a one-column DataFrame of dates).

    Result: the segment columns plus ``as_of``, one row per (date, customer
    present by then).
    """
    if isinstance(dates, DataFrame):
        distinct = dates.agg(F.collect_set(F.col(dates.columns[0]).cast("date")).alias("_dates"))
        history = with_constants(daily_history(receipts), distinct)
    else:
        days = sorted({d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d)) for d in dates})
        # Between month ends whole months are in or out, so a monthly history
        # is enough and far shorter than a daily one.
        month_grain = all((d + dt.timedelta(days=1)).day == 1 for d in days)
        history = monthly_history(receipts) if month_grain else daily_history(receipts)
        history = history.withColumn("_dates", F.array(*[F.lit(d) for d in days]))
    # Ranking and the result both start from the history. Stored, it spares
    # them a second pass over the receipts and outlives lost executors.
    checkpoint_root(receipts.sparkSession)
    history = history.checkpoint()
    scored = score_customers(totals_as_of(history), levels, shares, as_of=F.col("as_of"), by=["as_of"])
    return scored.select("as_of", *SEGMENT_COLUMNS)


def month_ends(first: str, last: str) -> list[dt.date]:
    """Last day of every month from the month of ``first`` to that of ``last``."""
    start, end = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    out, y, m = [], start.year, start.month
    while (y, m) <= (end.year, end.month):
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append(dt.date(ny, nm, 1) - dt.timedelta(days=1))
        y, m = ny, nm
    return out


def monthly_segment_snapshots(receipts: DataFrame, first: str = "2023-01-31", last: str = "2024-12-31") -> DataFrame:
    """Size, value and active customers of each ABC class at every month end."""
    snaps = segment_snapshots(receipts, month_ends(first, last))
    return snaps.groupBy("as_of", "abc_class").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("monetary").cast(WIDE_MONEY).alias("revenue"),
        F.count(F.when(F.col("r_score") >= 3, 1)).alias("active_customers"),
    )


def customer_segment_history(receipts: DataFrame, first: str = "2023-01-31", last: str = "2024-12-31") -> DataFrame:
    """The periods in which each customer held one ABC class and one campaign, by month end.

    ``valid_to`` is the first month end after the period, null while it lasts.
    """
    held = segment_snapshots(receipts, month_ends(first, last)).select("card", "as_of", "abc_class", campaign_expr().alias("campaign"))
    history = Window.partitionBy("card").orderBy("as_of")
    segment = F.struct("abc_class", "campaign")
    began = F.coalesce(segment != F.lag(segment).over(history), F.lit(True))
    periods = held.withColumn("_began", began.cast("int")).withColumn("_period", F.sum("_began").over(history))
    until = F.last_day(F.add_months(F.max("as_of"), 1))
    return periods.groupBy("card", "_period", "abc_class", "campaign").agg(
        F.min("as_of").alias("valid_from"),
        F.when(F.max("as_of") < F.last_day(F.lit(last).cast("date")), until).alias("valid_to"),
        F.count(F.lit(1)).cast("int").alias("months"),
    ).select("card", "valid_from", "valid_to", "abc_class", "campaign", "months")


def segment_migration(receipts: DataFrame, d1: str = "2023-12-31", d2: str = "2024-12-31") -> DataFrame:
    """Customers moving between ABC classes from ``d1`` to ``d2`` (``new`` when absent at ``d1``)."""
    def class_at(day: str):
        return F.max(F.when(F.col("as_of") == F.lit(day).cast("date"), F.col("abc_class")))

    per_card = segment_snapshots(receipts, [d1, d2]).groupBy("card").agg(
        F.coalesce(class_at(d1), F.lit("new")).alias("from_class"), class_at(d2).alias("to_class")
    )
    return per_card.groupBy("from_class", "to_class").agg(F.count(F.lit(1)).alias("customers"))


def rfm_code_transitions(receipts: DataFrame, first: str = "2023-01-31", last: str = "2024-12-31") -> DataFrame:
    """Customers moving between RFM codes from each month end to the next.

    One row per (``as_of``, ``from_code``, ``to_code``) that has customers,
    with their share of all who had ``from_code`` (``new``: absent a month
    earlier). Finer than ABC classes, it shows which narrow groups drift.
    """
    # A card that has bought once is present at every later date, so its previous row is a month older.
    history = Window.partitionBy("card").orderBy("as_of")
    moves = segment_snapshots(receipts, month_ends(first, last)).select(
        "as_of", F.coalesce(F.lag("rfm_code").over(history), F.lit("new")).alias("from_code"), F.col("rfm_code").alias("to_code")
    )
    counted = moves.filter(F.col("as_of") > F.last_day(F.lit(first).cast("date"))).groupBy("as_of", "from_code", "to_code").agg(
        F.count(F.lit(1)).alias("customers")
    )
    same_start = F.sum("customers").over(Window.partitionBy("as_of", "from_code"))
    return counted.withColumn("share", share(F.col("customers"), same_start))


def grow_receipt_trend(receipts: DataFrame, first: str = "2023-02-01", last: str = "2024-12-01") -> DataFrame:
    """Per month, the average receipt of the audience to grow next to that of everybody else.

    A month's audience is fixed at the end of the month before: customers of
    class B or C with an R score of 3 or more. Months without receipts keep
    their row, with null averages.
    """
    ends = month_ends(first, last)
    before = [end.replace(day=1) - dt.timedelta(days=1) for end in ends]
    audience = segment_snapshots(receipts, before).filter(F.col("abc_class").isin("B", "C") & (F.col("r_score") >= 3))
    members = audience.select(F.date_add("as_of", 1).alias("month"), "card", F.lit(True).alias("_in"))
    spend = customer_monthly_spend(receipts).select("month", "card", "receipts", "spend")
    # Members and buyers meet by grouping: each is at most one row per card and month.
    per_card = members.unionByName(spend, allowMissingColumns=True).groupBy("month", "card").agg(
        F.coalesce(F.max("_in"), F.lit(False)).alias("_in"), F.max("receipts").alias("receipts"), F.max("spend").alias("spend")
    )
    grow = F.col("_in")
    totals = per_card.groupBy("month").agg(
        F.count(F.when(grow, 1)).alias("audience"),
        F.count(F.when(grow, F.col("receipts"))).alias("buyers"),
        F.sum(F.when(grow, F.col("receipts"))).alias("receipts"),
        F.sum(F.when(grow, F.col("spend"))).alias("revenue"),
        share(F.sum(F.when(~grow, F.col("spend"))), F.sum(F.when(~grow, F.col("receipts")))).alias("other_avg_receipt"),
    )
    months = receipts.sparkSession.createDataFrame([(end.replace(day=1),) for end in ends], "month date")
    none = F.lit(0)
    return months.join(totals, "month", "left").select(
        "month",
        F.coalesce("audience", none).cast("bigint").alias("audience"),
        F.coalesce("buyers", none).cast("bigint").alias("buyers"),
        F.coalesce("receipts", none).cast("bigint").alias("receipts"),
        F.coalesce("revenue", none).cast(WIDE_MONEY).alias("revenue"),
        share(F.col("revenue"), F.col("receipts")).alias("avg_receipt"),
        "other_avg_receipt",
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
SEGMENT_AS_OF_SQL = _segments_sql(as_of=DEFAULT_AS_OF)
SEGMENT_MIGRATION_SQL = f"""
WITH a AS ({_segments_sql(as_of="2023-12-31")}), b AS ({_segments_sql(as_of="2024-12-31")})
SELECT coalesce(a.abc_class, 'new') AS from_class, b.abc_class AS to_class, count(*) AS customers
FROM b LEFT JOIN a USING (card) GROUP BY 1, 2
"""
MONTHLY_SEGMENT_SNAPSHOTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT DATE '{d.isoformat()}' AS as_of, abc_class, count(*) AS customers, sum(monetary) AS revenue,
       count(*) FILTER (WHERE r_score >= 3) AS active_customers
FROM ({_segments_sql(as_of=d.isoformat())}) GROUP BY abc_class"""
    for d in month_ends("2023-01-31", "2024-12-31")
)

_MONTH_END_SEGMENTS_SQL = "\nUNION ALL\n".join(
    f"SELECT DATE '{d.isoformat()}' AS as_of, card, rfm_code, abc_class, r_score, frequency FROM ({_segments_sql(as_of=d.isoformat())})"
    for d in month_ends("2023-01-31", "2024-12-31")
)
RFM_CODE_TRANSITIONS_SQL = f"""
WITH s AS MATERIALIZED ({_MONTH_END_SEGMENTS_SQL}),
m AS (SELECT b.as_of, coalesce(a.rfm_code, 'new') AS from_code, b.rfm_code AS to_code, count(*) AS customers
      FROM s b LEFT JOIN s a ON a.card = b.card AND a.as_of = last_day(b.as_of - INTERVAL 1 MONTH)
      WHERE b.as_of > DATE '2023-01-31' GROUP BY 1, 2, 3)
SELECT *, customers / sum(customers) OVER (PARTITION BY as_of, from_code) AS share FROM m
"""
CUSTOMER_SEGMENT_HISTORY_SQL = f"""
WITH s AS MATERIALIZED ({_MONTH_END_SEGMENTS_SQL}),
h AS (SELECT card, as_of, abc_class, {CAMPAIGN_SQL_EXPR} AS campaign, row_number() OVER (PARTITION BY card ORDER BY as_of) AS n FROM s),
g AS (SELECT *, n - row_number() OVER (PARTITION BY card, abc_class, campaign ORDER BY as_of) AS run FROM h)
SELECT card, min(as_of) AS valid_from, CASE WHEN max(as_of) < DATE '2024-12-31' THEN last_day(max(as_of) + INTERVAL 1 DAY) END AS valid_to,
       abc_class, campaign, CAST(count(*) AS INTEGER) AS months
FROM g GROUP BY card, abc_class, campaign, run
"""
GROW_RECEIPT_TREND_SQL = f"""
WITH s AS MATERIALIZED ({_MONTH_END_SEGMENTS_SQL}),
a AS (SELECT CAST(as_of + INTERVAL 1 DAY AS DATE) AS month, card FROM s
      WHERE abc_class IN ('B', 'C') AND r_score >= 3 AND as_of < DATE '2024-12-31'),
r AS (SELECT CAST(date_trunc('month', datetime) AS DATE) AS month, trim(card, ' ') AS card, summ_with_disc AS paid FROM receipts
      WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')),
j AS (SELECT r.*, a.card IS NOT NULL AS grow FROM r LEFT JOIN a ON a.month = r.month AND a.card = r.card),
t AS (SELECT month, count(DISTINCT card) FILTER (WHERE grow) AS buyers, count(*) FILTER (WHERE grow) AS receipts,
             coalesce(sum(paid) FILTER (WHERE grow), 0) AS revenue, count(*) FILTER (WHERE NOT grow) AS others,
             coalesce(sum(paid) FILTER (WHERE NOT grow), 0) AS other_revenue
      FROM j GROUP BY month),
n AS (SELECT month, count(*) AS audience FROM a GROUP BY month),
d AS (SELECT CAST(unnest(generate_series(DATE '2023-02-01', DATE '2024-12-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT month, coalesce(audience, 0) AS audience, coalesce(buyers, 0) AS buyers, coalesce(receipts, 0) AS receipts,
       coalesce(revenue, 0) AS revenue, CASE WHEN receipts > 0 THEN CAST(revenue AS DOUBLE) / receipts END AS avg_receipt,
       CASE WHEN others > 0 THEN CAST(other_revenue AS DOUBLE) / others END AS other_avg_receipt
FROM d LEFT JOIN n USING (month) LEFT JOIN t USING (month)
"""
