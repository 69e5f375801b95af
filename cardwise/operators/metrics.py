"""Per-customer Recency, Frequency and Monetary metrics.

All three come from one aggregation of the valid receipts keyed by the
trimmed card: that is the only receipt-sized shuffle of the segmentation.
Partial aggregation runs before the exchange, so a house card holding a
large share of all rows is reduced map-side and does not skew a reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.common import with_constants
from cardwise.operators.cards import valid_receipts
from cardwise.schema import MONEY


def customer_totals(valid: DataFrame) -> DataFrame:
    """Aggregate already-validated receipts (trimmed ``card``) to one row per card."""
    return valid.groupBy("card").agg(
        F.max("datetime").alias("last_purchase"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("summ_with_disc"), F.lit(0).cast(MONEY)).cast(MONEY).alias("monetary"),
    )


def aggregate_customers(receipts: DataFrame, as_of=None) -> DataFrame:
    """One row per valid card: last purchase time, purchase count and net spend.

    Every valid row counts, exact repeats included; null amounts are skipped
    and an all-null total is 0.
    """
    return customer_totals(valid_receipts(receipts, as_of))


def with_recency(customers: DataFrame, as_of=None) -> DataFrame:
    """Add ``as_of`` and ``recency_days`` (calendar days from the date of the last purchase).

    Without ``as_of`` the reference date is the latest purchase date of the
    whole base, found by a one-row aggregate attached as a constant.
    """
    if as_of is None:
        ref = customers.agg(F.max(F.to_date("last_purchase")).alias("as_of"))
        out = with_constants(customers, ref)
    else:
        out = customers.withColumn("as_of", F.lit(as_of).cast("date"))
    return out.withColumn("recency_days", F.datediff(F.col("as_of"), F.to_date("last_purchase")))


def recency_table(receipts: DataFrame, as_of=None) -> DataFrame:
    """Per valid card: last purchase, frequency, monetary and recency_days (with ``as_of``)."""
    return with_recency(aggregate_customers(receipts, as_of), as_of)


def recency(receipts: DataFrame, as_of=None) -> DataFrame:
    """Days since each valid card's last purchase, to ``as_of`` or the base's latest purchase date."""
    return with_recency(aggregate_customers(receipts, as_of), as_of).select(
        "card", "last_purchase", "as_of", "recency_days"
    )


def frequency(receipts: DataFrame) -> DataFrame:
    """Number of valid receipt rows per card (repeats, refunds and null amounts all count)."""
    return aggregate_customers(receipts).select("card", "frequency")


def monetary(receipts: DataFrame) -> DataFrame:
    """Exact net spend per card: sum of ``summ_with_disc``, nulls skipped, 0 when all null."""
    return aggregate_customers(receipts).select("card", "monetary")


def customer_base_size(receipts: DataFrame) -> DataFrame:
    """Exactly one row: distinct valid customers and their receipts (0 and 0 when none)."""
    totals = customer_totals(valid_receipts(receipts))
    return totals.agg(
        F.count(F.lit(1)).alias("customers"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("bigint").alias("valid_receipts"),
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
_CUSTOMERS_CTE = """
WITH v AS (
  SELECT trim(card, ' ') AS card, datetime, summ_with_disc FROM receipts
  WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0
    AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
), c AS (
  SELECT card, max(datetime) AS last_purchase, count(*) AS frequency,
         coalesce(sum(summ_with_disc), 0) AS monetary
  FROM v GROUP BY card
)
"""
AGGREGATE_CUSTOMERS_SQL = _CUSTOMERS_CTE + "SELECT card, last_purchase, frequency, monetary FROM c"
RECENCY_SQL = (
    _CUSTOMERS_CTE
    + ", a AS (SELECT max(CAST(last_purchase AS DATE)) AS as_of FROM c) "
    + "SELECT card, last_purchase, as_of, CAST(date_diff('day', CAST(last_purchase AS DATE), as_of) AS INTEGER) AS recency_days FROM c, a"
)
FREQUENCY_SQL = _CUSTOMERS_CTE + "SELECT card, frequency FROM c"
MONETARY_SQL = _CUSTOMERS_CTE + "SELECT card, monetary FROM c"
CUSTOMER_BASE_SIZE_SQL = _CUSTOMERS_CTE + "SELECT count(*) AS customers, coalesce(sum(frequency), 0) AS valid_receipts FROM c"
