"""Data-quality checks on uploaded receipts.

Tills re-upload rows, reuse document numbers, lose the card when offline and
reset their clocks. These operators count and isolate such rows before
segmentation. Exact repeats are found by grouping on all eight columns
(nulls compare equal in Spark grouping); partial aggregation merges copies
map-side, so even a row repeated a great many times costs one reducer row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.functions.cards import card_key, card_status, is_valid_card
from cardwise.functions.dates import calendar_date
from cardwise.operators.common import share, with_constants
from cardwise.operators.shops import with_canonical_shop
from cardwise.schema import RECEIPT_COLUMNS

QUALITY_CHECKS = [
    "null_datetime",
    "clock_reset",
    "missing_card",
    "offline_card",
    "padded_card",
    "null_shop",
    "unknown_shop",
    "null_amount",
    "refund",
    "above_summ",
    "null_doc_id",
    "exact_repeat",
]
# A till whose clock was reset writes dates before this day.
CLOCK_RESET_BEFORE = "2000-01-01"


def row_copies(receipts: DataFrame) -> DataFrame:
    """One row per distinct receipt row with ``copies``, its number of occurrences."""
    return receipts.groupBy(*RECEIPT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def duplicate_receipts(receipts: DataFrame) -> DataFrame:
    """Distinct receipt rows occurring more than once, with their number of copies."""
    return row_copies(receipts).filter(F.col("copies") > 1)


def dedup_receipts(receipts: DataFrame) -> DataFrame:
    """One row per distinct receipt row (all eight columns, nulls equal); idempotent."""
    return receipts.select(*RECEIPT_COLUMNS).distinct()


def reused_doc_ids(receipts: DataFrame) -> DataFrame:
    """Document numbers carried by at least two distinct rows."""
    distinct_rows = row_copies(receipts.filter(F.col("doc_id").isNotNull()))
    return (
        distinct_rows.groupBy("doc_id")
        .agg(F.count(F.lit(1)).alias("distinct_rows"), F.sum("copies").cast("bigint").alias("rows"))
        .filter(F.col("distinct_rows") >= 2)
    )


def data_quality_report(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """One row per check with the failing rows and their share of all rows.

    Per-row checks are counted in one aggregation over the receipts
    (matched to the shop directory by broadcast); exact repeats come from
    the grouped copies. A row may fail several checks.
    """
    status = card_status("card")
    rows = with_canonical_shop(receipts, shops)
    flags = {
        "null_datetime": F.col("datetime").isNull(),
        "clock_reset": F.col("datetime") < F.lit(CLOCK_RESET_BEFORE).cast("timestamp_ntz"),
        "missing_card": status == "missing",
        "offline_card": status == "offline",
        "padded_card": (status == "valid") & (F.col("card") != card_key("card")),
        "null_shop": F.col("shop").isNull(),
        "unknown_shop": F.col("shop").isNotNull() & F.col("canonical_shop").isNull(),
        "null_amount": F.col("summ_with_disc").isNull(),
        "refund": F.col("summ_with_disc") < 0,
        "above_summ": F.col("summ_with_disc") > F.col("summ"),
        "null_doc_id": F.col("doc_id").isNull(),
    }
    counts = rows.agg(
        F.count(F.lit(1)).alias("_all"),
        *[F.count(F.when(cond, 1)).alias(name) for name, cond in flags.items()],
    )
    repeats = row_copies(receipts).agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).cast("bigint").alias("exact_repeat"))
    both = with_constants(counts, repeats)
    stacked = F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).cast("bigint").alias("rows")) for n in QUALITY_CHECKS])
    return both.select("_all", F.inline(stacked)).select(
        "check", "rows", F.when(F.col("_all") > 0, share(F.col("rows"), F.col("_all"))).alias("share")
    )


def shared_card_detection(receipts: DataFrame, limit: int = 20) -> DataFrame:
    """Valid cards with more than ``limit`` valid receipts on some day.

    Receipts are reduced to counts per (card, day) and to distinct pairs of
    card and trimmed shop name before anything is gathered by card.
    """
    valid = receipts.filter(F.col("datetime").isNotNull() & is_valid_card("card")).select(
        card_key("card").alias("card"), calendar_date("datetime").alias("day"), "shop"
    )
    daily = valid.groupBy("card", "day").agg(F.count(F.lit(1)).alias("n"))
    flagged = (
        daily.groupBy("card")
        .agg(
            F.count(F.when(F.col("n") > limit, 1)).alias("busy_days"),
            F.max("n").alias("max_daily"),
            F.sum("n").cast("bigint").alias("receipts"),
        )
        .filter(F.col("busy_days") > 0)
    )
    shops_used = (
        valid.select("card", F.btrim("shop", F.lit(" ")).alias("_shop"))
        .distinct()
        .groupBy("card")
        .agg(F.count("_shop").alias("shops_used"))
    )
    return flagged.join(shops_used, "card", "left").select(
        "card",
        F.col("busy_days").cast("bigint").alias("busy_days"),
        F.col("max_daily").cast("bigint").alias("max_daily"),
        "receipts",
        F.coalesce("shops_used", F.lit(0)).cast("bigint").alias("shops_used"),
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
_ALL8 = "datetime, shop, card, bonus_earned, bonus_spent, summ, summ_with_disc, doc_id"
DUPLICATE_RECEIPTS_SQL = f"SELECT {_ALL8}, count(*) AS copies FROM receipts GROUP BY ALL HAVING count(*) > 1"
DEDUP_RECEIPTS_SQL = f"SELECT DISTINCT {_ALL8} FROM receipts"
REUSED_DOC_IDS_SQL = f"""
SELECT doc_id, count(*) AS distinct_rows, sum(c) AS rows
FROM (SELECT {_ALL8}, count(*) AS c FROM receipts WHERE doc_id IS NOT NULL GROUP BY ALL)
GROUP BY doc_id HAVING count(*) >= 2
"""
SHARED_CARD_DETECTION_SQL = """
WITH v AS (
  SELECT trim(card, ' ') AS card, CAST(datetime AS DATE) AS day, shop FROM receipts
  WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
), d AS (SELECT card, day, count(*) AS n FROM v GROUP BY 1, 2),
f AS (SELECT card, count(*) FILTER (WHERE n > 20) AS busy_days, max(n) AS max_daily, sum(n) AS receipts
      FROM d GROUP BY card HAVING count(*) FILTER (WHERE n > 20) > 0)
SELECT f.card, busy_days, max_daily, receipts,
       (SELECT count(DISTINCT trim(shop, ' ')) FROM v WHERE v.card = f.card) AS shops_used
FROM f
"""
DATA_QUALITY_REPORT_SQL = """
WITH dir AS (SELECT DISTINCT replace(lower(trim(shop, ' ')), 'ё', 'е') AS k FROM shops),
r AS (
  SELECT receipts.*, dir.k IS NOT NULL AS known,
         CASE WHEN card IS NULL OR length(trim(card, ' ')) = 0 THEN 'missing'
              WHEN regexp_matches(trim(card, ' '), '[^0-9]') THEN 'offline' ELSE 'valid' END AS st
  FROM receipts LEFT JOIN dir ON dir.k = replace(lower(trim(receipts.shop, ' ')), 'ё', 'е')
), n AS (SELECT count(*) AS total FROM receipts),
c AS (
  SELECT 'null_datetime' AS "check", count(*) FILTER (WHERE datetime IS NULL) AS rows FROM r
  UNION ALL SELECT 'clock_reset', count(*) FILTER (WHERE datetime < TIMESTAMP '2000-01-01') FROM r
  UNION ALL SELECT 'missing_card', count(*) FILTER (WHERE st = 'missing') FROM r
  UNION ALL SELECT 'offline_card', count(*) FILTER (WHERE st = 'offline') FROM r
  UNION ALL SELECT 'padded_card', count(*) FILTER (WHERE st = 'valid' AND card <> trim(card, ' ')) FROM r
  UNION ALL SELECT 'null_shop', count(*) FILTER (WHERE shop IS NULL) FROM r
  UNION ALL SELECT 'unknown_shop', count(*) FILTER (WHERE shop IS NOT NULL AND NOT known) FROM r
  UNION ALL SELECT 'null_amount', count(*) FILTER (WHERE summ_with_disc IS NULL) FROM r
  UNION ALL SELECT 'refund', count(*) FILTER (WHERE summ_with_disc < 0) FROM r
  UNION ALL SELECT 'above_summ', count(*) FILTER (WHERE summ_with_disc > summ) FROM r
  UNION ALL SELECT 'null_doc_id', count(*) FILTER (WHERE doc_id IS NULL) FROM r
  UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM receipts GROUP BY datetime, shop, card, bonus_earned, bonus_spent, summ, summ_with_disc, doc_id)
)
SELECT "check", rows, CASE WHEN total > 0 THEN rows / total END AS share FROM c, n
"""
