"""Card validation: label, filter and count receipts by card status."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.common import with_constants
from cardwise.functions.cards import MISSING, card_key, card_status, is_valid_card
from cardwise.schema import MONEY, RECEIPT_COLUMNS


def classify_cards(receipts: DataFrame, valid: Column | None = None) -> DataFrame:
    """Add ``card_status`` (valid / offline / missing) to every receipt row.

    ``valid`` may replace the default digit rule with another predicate; a
    non-blank card failing it is ``offline``.
    """
    status = card_status("card")
    if valid is not None:
        status = F.when(status == MISSING, status).when(F.coalesce(valid, F.lit(False)), "valid").otherwise("offline")
    return receipts.withColumn("card_status", status)


def filter_valid_cards(receipts: DataFrame, valid: Column | None = None) -> DataFrame:
    """Keep the receipt rows with a valid card, all columns unchanged (card not trimmed)."""
    predicate = is_valid_card("card") if valid is None else (card_key("card").isNotNull() & F.coalesce(valid, F.lit(False)))
    return receipts.filter(predicate)


def valid_receipts(receipts: DataFrame, as_of=None) -> DataFrame:
    """Receipts that feed segmentation: valid card, non-null datetime, and,
    given ``as_of`` (a date or ISO string), dated on or before it.

    ``card`` is replaced by the trimmed customer key.
    """
    cond = F.col("datetime").isNotNull() & is_valid_card("card")
    if as_of is not None:
        cond = cond & (F.to_date("datetime") <= F.lit(as_of).cast("date"))
    return receipts.filter(cond).withColumn("card", card_key("card"))


def card_status_counts(receipts: DataFrame) -> DataFrame:
    """Receipts, share of all rows, distinct trimmed cards and revenue per card status."""
    labelled = receipts.select(
        card_status("card").alias("card_status"),
        card_key("card").alias("_key"),
        "summ_with_disc",
    )
    total = receipts.agg(F.count(F.lit(1)).alias("_total"))
    counts = labelled.groupBy("card_status").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_distinct("_key").alias("distinct_cards"),
        F.coalesce(F.sum("summ_with_disc"), F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
    )
    return with_constants(counts, total).select(
        "card_status",
        "receipts",
        F.try_divide(F.col("receipts"), F.col("_total")).cast("double").alias("receipt_share"),
        "distinct_cards",
        "revenue",
    )


# Reference SQL (DuckDB dialect) of the rows segmentation starts from: valid
# card, non-null datetime, card trimmed of U+0020 spaces.
VALID_RECEIPTS_SQL = """
SELECT trim(card, ' ') AS card, datetime, shop, bonus_earned, bonus_spent,
       summ, summ_with_disc, doc_id
FROM receipts
WHERE datetime IS NOT NULL
  AND length(trim(card, ' ')) > 0
  AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
"""

CARD_STATUS_SQL_EXPR = (
    "CASE WHEN card IS NULL OR length(trim(card, ' ')) = 0 THEN 'missing' "
    "WHEN regexp_matches(trim(card, ' '), '[^0-9]') THEN 'offline' ELSE 'valid' END"
)

CLASSIFY_CARDS_SQL = f"SELECT *, {CARD_STATUS_SQL_EXPR} AS card_status FROM receipts"

FILTER_VALID_CARDS_SQL = f"SELECT * FROM receipts WHERE {CARD_STATUS_SQL_EXPR} = 'valid'"

CARD_STATUS_COUNTS_SQL = f"""
SELECT card_status, count(*) AS receipts,
       count(*) / (SELECT count(*) FROM receipts) AS receipt_share,
       count(DISTINCT CASE WHEN card_status <> 'missing' THEN trim(card, ' ') END) AS distinct_cards,
       coalesce(sum(summ_with_disc), 0) AS revenue
FROM (SELECT *, {CARD_STATUS_SQL_EXPR} AS card_status FROM receipts)
GROUP BY card_status
"""

__all__ = ["classify_cards", "filter_valid_cards", "valid_receipts", "card_status_counts", "RECEIPT_COLUMNS"]
