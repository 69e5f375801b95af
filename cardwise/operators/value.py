"""Customer value views: top spenders, revenue-share ABC, bonuses and refunds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import share, with_constants
from cardwise.operators.ranking import exclusive_prefix_sums
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.schema import MONEY, WIDE_MONEY


def top_customers(customers: DataFrame, k: int = 100) -> DataFrame:
    """Customers whose spend rank (1 + customers with strictly greater spend) is at most ``k``.

    Everyone tied at the cut is kept. The k-th largest spend comes from a
    per-partition top-k merge (``k`` rows per task); only customers at or
    above it, at most ``k`` distinct spends, are ranked.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    kth = customers.select("monetary").orderBy(F.col("monetary").desc()).limit(k).agg(F.min("monetary").alias("_kth"))
    top = with_constants(customers, kth).filter(F.col("monetary") >= F.col("_kth")).drop("_kth")
    # At most k distinct spends reach the k-th: a bounded table for the rank window.
    spends = top.groupBy("monetary").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("monetary").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranks = spends.select("monetary", (F.lit(1) + F.coalesce(F.sum("_n").over(higher), F.lit(0))).cast("bigint").alias("spend_rank"))
    return top.join(F.broadcast(ranks), "monetary").filter(F.col("spend_rank") <= k).select(
        "card", "spend_rank", "monetary", "frequency"
    )


def abc_by_revenue_share(customers: DataFrame, shares: tuple[int, int, int] = (20, 30, 50), buckets: int | None = None) -> DataFrame:
    """Pareto ABC by cumulative revenue.

    With T the total of positive spends and ``above`` the spend of customers
    with strictly greater (positive) spend: A when ``above < 20% T``, B when
    ``above < 50% T``, else C; non-positive spenders are C. ``cum_share`` is
    ``(above + monetary) / T``. ``above`` is an exact prefix sum over the
    histogram of distinct spends, joined back on the spend value. Customers
    without positive spend have no match there; each gets a negative key of
    its own, so that the many with a spend of 0 don't meet in one task.
    """
    a, b, _ = shares
    positive = customers.filter(F.col("monetary") > 0)
    hist = positive.groupBy("monetary").agg(F.sum("monetary").alias("amount")).withColumn("_key", -F.col("monetary"))
    ranked = exclusive_prefix_sums(hist, "_key", ["amount"], buckets=buckets).select(
        F.col("monetary").alias("_spend"), F.col("amount_before").alias("_above"), F.col("amount_total").alias("_t")
    )
    apart = (F.lit(-1) - F.crc32("card")).cast(MONEY)
    spend = F.when(F.col("monetary") > 0, F.col("monetary")).otherwise(apart)
    joined = customers.withColumn("_spend", spend.cast(MONEY)).join(ranked, "_spend", "left")
    above, t = F.col("_above"), F.col("_t")
    cls = (
        F.when(F.col("_t").isNull() | (F.col("monetary") <= 0), "C")
        .when(above * 100 < t * a, "A")
        .when(above * 100 < t * (a + b), "B")
        .otherwise("C")
    )
    return joined.select(
        "card",
        "monetary",
        F.when(F.col("monetary") > 0, share(above + F.col("monetary"), t)).alias("cum_share"),
        cls.alias("abc_revenue"),
    )


def bonus_balance(receipts: DataFrame) -> DataFrame:
    """Bonus points each valid customer earned, redeemed and still holds."""
    zero = F.lit(0).cast(MONEY)
    per_card = valid_receipts(receipts).groupBy("card").agg(
        F.coalesce(F.sum("bonus_earned"), zero).cast(MONEY).alias("earned"),
        F.coalesce(F.sum("bonus_spent"), zero).cast(MONEY).alias("spent"),
    )
    return per_card.withColumn("balance", (F.col("earned") - F.col("spent")).cast("decimal(29,2)"))


def bonus_by_segment(segments: DataFrame, balances: DataFrame) -> DataFrame:
    """Per ABC class: customers, redeemers, bonus earned and spent, redemption rate and mean balance."""
    joined = segments.select("card", "abc_class").join(balances, "card", "left")
    grouped = joined.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("spent") > 0, 1)).alias("redeemers"),
        F.sum("earned").cast(WIDE_MONEY).alias("earned"),
        F.sum("spent").cast(WIDE_MONEY).alias("spent"),
        F.avg(F.col("balance").cast("double")).alias("avg_balance"),
    )
    return grouped.select(
        "abc_class", "customers", "redeemers", "earned", "spent",
        F.when(F.col("earned") != 0, share(F.col("spent"), F.col("earned"))).alias("redemption_rate"),
        "avg_balance",
    )


def refund_summary(receipts: DataFrame, segments: DataFrame) -> DataFrame:
    """Per ABC class: customers, customers with refunds, refund receipts and the amount refunded."""
    refunds = (
        valid_receipts(receipts)
        .filter(F.col("summ_with_disc") < 0)
        .groupBy("card")
        .agg(F.count(F.lit(1)).alias("_refunds"), F.sum("summ_with_disc").alias("_amount"))
    )
    joined = segments.select("card", "abc_class").join(refunds, "card", "left")
    return joined.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_refunds").alias("refunders"),
        F.coalesce(F.sum("_refunds"), F.lit(0)).cast("bigint").alias("refunds"),
        (-F.coalesce(F.sum("_amount"), F.lit(0))).cast(WIDE_MONEY).alias("refunded"),
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
_SEG = f"({SEGMENT_CUSTOMERS_SQL})"
TOP_CUSTOMERS_SQL = f"""
SELECT card, spend_rank, monetary, frequency FROM (
  SELECT card, rank() OVER (ORDER BY monetary DESC) AS spend_rank, monetary, frequency FROM {_SEG}
) WHERE spend_rank <= 100
"""
ABC_BY_REVENUE_SHARE_SQL = f"""
WITH s AS (SELECT card, monetary FROM {_SEG}),
t AS (SELECT sum(monetary) AS t FROM s WHERE monetary > 0),
a AS (SELECT s.card, s.monetary,
             (SELECT coalesce(sum(p.monetary), 0) FROM s p WHERE p.monetary > s.monetary AND p.monetary > 0) AS above
      FROM s)
SELECT card, monetary,
       CASE WHEN t.t IS NULL OR t.t = 0 OR monetary <= 0 THEN NULL ELSE CAST(above + monetary AS DOUBLE) / CAST(t.t AS DOUBLE) END AS cum_share,
       CASE WHEN t.t IS NULL OR t.t = 0 OR monetary <= 0 THEN 'C'
            WHEN above * 100 < t.t * 20 THEN 'A' WHEN above * 100 < t.t * 50 THEN 'B' ELSE 'C' END AS abc_revenue
FROM a, t
"""
_BAL = """
SELECT trim(card, ' ') AS card, coalesce(sum(bonus_earned), 0) AS earned, coalesce(sum(bonus_spent), 0) AS spent,
       coalesce(sum(bonus_earned), 0) - coalesce(sum(bonus_spent), 0) AS balance
FROM receipts
WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
GROUP BY 1
"""
BONUS_BALANCE_SQL = _BAL
BONUS_BY_SEGMENT_SQL = f"""
SELECT abc_class, count(*) AS customers, count(*) FILTER (WHERE spent > 0) AS redeemers,
       sum(earned) AS earned, sum(spent) AS spent,
       CASE WHEN sum(earned) <> 0 THEN CAST(sum(spent) AS DOUBLE) / CAST(sum(earned) AS DOUBLE) END AS redemption_rate,
       avg(CAST(balance AS DOUBLE)) AS avg_balance
FROM {_SEG} s LEFT JOIN ({_BAL}) b USING (card) GROUP BY abc_class
"""
REFUND_SUMMARY_SQL = f"""
WITH r AS (
  SELECT trim(card, ' ') AS card, count(*) AS n, sum(summ_with_disc) AS amt FROM receipts
  WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
    AND summ_with_disc < 0
  GROUP BY 1
)
SELECT abc_class, count(*) AS customers, count(r.card) AS refunders, coalesce(sum(n), 0) AS refunds,
       -coalesce(sum(amt), 0) AS refunded
FROM {_SEG} s LEFT JOIN r USING (card) GROUP BY abc_class
"""
