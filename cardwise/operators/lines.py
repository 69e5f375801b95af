"""What customers buy: receipt lines matched with customers and receipts.

A line carries only a document number. Numbers are reused now and then, so a
line is credited to a customer only if all valid receipts with its number are
theirs. Repeated uploads of a line share ``line_id`` and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.dates import calendar_date
from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import share, with_constants
from cardwise.operators.registry import CARD_REGISTRY_MERGE_SQL, reachable_flag
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.schema import RECEIPT_COLUMNS, WIDE_MONEY

# Tills send lines since this day.
LINES_SINCE = "2024-01-01"


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``."""
    return lines.dropDuplicates(["line_id"])


def product_name() -> Column:
    """The product without surrounding spaces (U+0020), null when blank."""
    name = F.btrim("product", F.lit(" "))
    return F.when(F.length(name) > 0, name)


def category_name() -> Column:
    """The category in lower case without surrounding spaces, ``unknown`` when blank."""
    name = F.lower(F.btrim("category", F.lit(" ")))
    return F.when(F.length(name) > 0, name).otherwise("unknown")


def purchases(lines: DataFrame) -> DataFrame:
    """Distinct lines of a named product that was bought, not returned, with the clean ``product``."""
    bought = distinct_lines(lines).withColumn("product", product_name())
    return bought.filter(F.col("product").isNotNull() & (F.col("quantity") >= 1))


def document_owners(receipts: DataFrame) -> DataFrame:
    """(doc_id, card, day) for every document number used by exactly one customer.

    ``day`` is the first date of the customer's valid receipts with the number.
    """
    documents = valid_receipts(receipts).filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.min("card").alias("card"), F.max("card").alias("_last"), F.min(calendar_date("datetime")).alias("day")
    )
    return documents.filter(F.col("card") == F.col("_last")).drop("_last")


def segment_category_profile(lines: DataFrame, receipts: DataFrame, segments: DataFrame) -> DataFrame:
    """Customers and amount per (ABC class, category), and how much a class favours a category.

    ``share`` is the category's part of the class's amount; ``affinity``
    compares it with the category's part of all amounts (1: as everybody).
    """
    classes = document_owners(receipts).join(segments.select("card", "abc_class"), "card")
    bought = distinct_lines(lines).select("doc_id", category_name().alias("category"), "amount").join(classes, "doc_id")
    profile = bought.groupBy("abc_class", "category").agg(
        F.count_distinct("card").alias("customers"), F.coalesce(F.sum("amount"), F.lit(0)).cast(WIDE_MONEY).alias("amount")
    )

    def total(*by: str) -> Column:
        # One row per class and category is left: a short table.
        return F.sum("amount").over(Window.partitionBy(*by))

    shared = profile.withColumn("share", share(F.col("amount"), total("abc_class")))
    return shared.withColumn("affinity", share(F.col("share"), share(total("category"), total())))


def receipt_line_reconciliation(lines: DataFrame, receipts: DataFrame, since: str = LINES_SINCE) -> DataFrame:
    """Compare every document's lines with its receipts dated ``since`` or later.

    One row per document number: how many receipts and lines it has, their
    totals and a ``status``: ``no_receipt``, ``no_lines``, ``unclear`` (an
    amount is missing), ``matched`` or ``different``. Repeated uploads count
    once on both sides.
    """
    dated = receipts.filter(calendar_date("datetime") >= F.lit(since).cast("date")).select(*RECEIPT_COLUMNS).distinct()
    # Both sides stacked and grouped once: no join, whichever side a number is missing on.
    stacked = dated.select("doc_id", F.col("summ").alias("receipt"), F.lit(None).alias("line"), F.lit(1).alias("_receipt")).unionByName(
        distinct_lines(lines).select("doc_id", F.lit(None).alias("receipt"), F.col("amount").alias("line"), F.lit(0).alias("_receipt"))
    )
    from_receipt = F.col("_receipt") == 1
    documents = stacked.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(
        F.count_if(from_receipt).alias("receipts"),
        F.count_if(~from_receipt).alias("lines"),
        F.sum("receipt").cast(WIDE_MONEY).alias("receipt_total"),
        F.sum("line").cast(WIDE_MONEY).alias("line_total"),
        F.count_if(F.coalesce("receipt", "line").isNull()).alias("_missing"),
    )
    status = (
        F.when(F.col("receipts") == 0, "no_receipt")
        .when(F.col("lines") == 0, "no_lines")
        .when(F.col("_missing") > 0, "unclear")
        .when(F.col("receipt_total") == F.col("line_total"), "matched")
        .otherwise("different")
    )
    return documents.withColumn("status", status).drop("_missing")


def split_lines(lines: DataFrame, documents: DataFrame) -> DataFrame:
    """Distinct lines with ``clean``: true if their document is ``matched`` in ``documents``."""
    matched = documents.filter(F.col("status") == "matched").select("doc_id", F.lit(True).alias("clean"))
    return distinct_lines(lines).join(matched, "doc_id", "left").select(*lines.columns, F.coalesce("clean", F.lit(False)).alias("clean"))


def refill_reminders(
    lines: DataFrame, receipts: DataFrame, customers: DataFrame, current: DataFrame, least_days: int = 3, ahead: int = 14
) -> DataFrame:
    """Products that reachable customers buy regularly and whose next pack is due within ``ahead`` days.

    A product is regular after ``least_days`` purchase days; the next is due
    one median gap after the last. ``customers`` are totals per card, whose
    latest purchase date is today's.
    """
    days = purchases(lines).join(document_owners(receipts), "doc_id").select("card", "product", "day").distinct()
    in_order = Window.partitionBy("card", "product").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(in_order))
    regular = days.withColumn("_gap", gap).groupBy("card", "product").agg(
        F.count(F.lit(1)).alias("purchase_days"), F.median("_gap").alias("gap_days"), F.max("day").alias("last_bought")
    ).filter(F.col("purchase_days") >= least_days)
    due = regular.withColumn("due_on", F.date_add("last_bought", F.floor("gap_days").cast("int")))
    today = customers.agg(F.max(calendar_date("last_purchase")).alias("_today"))
    soon = with_constants(due, today).filter(F.datediff("due_on", "_today").between(1, ahead)).drop("_today")
    return soon.join(current.filter(reachable_flag()).select("card"), "card", "left_semi")


# Reference SQL (DuckDB dialect) of the queries in this module.
_OWNED_SQL = """
l AS (SELECT DISTINCT ON (line_id) * FROM receipt_lines),
v AS (SELECT trim(card, ' ') AS card, CAST(datetime AS DATE) AS day, doc_id FROM receipts
      WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')),
o AS (SELECT doc_id, any_value(card) AS card, min(day) AS day FROM v WHERE doc_id IS NOT NULL
      GROUP BY doc_id HAVING count(DISTINCT card) = 1)
"""
_CATEGORY_SQL = "CASE WHEN length(trim(category, ' ')) > 0 THEN lower(trim(category, ' ')) ELSE 'unknown' END"
SEGMENT_CATEGORY_PROFILE_SQL = f"""
WITH {_OWNED_SQL},
g AS (SELECT abc_class, {_CATEGORY_SQL} AS category, count(DISTINCT card) AS customers, coalesce(sum(amount), 0) AS amount
      FROM l JOIN o USING (doc_id) JOIN ({SEGMENT_CUSTOMERS_SQL}) USING (card) GROUP BY 1, 2),
s AS (SELECT *, CAST(amount AS DOUBLE) / nullif(sum(amount) OVER (PARTITION BY abc_class), 0) AS share,
             CAST(sum(amount) OVER (PARTITION BY category) AS DOUBLE) / nullif(sum(amount) OVER (), 0) AS overall FROM g)
SELECT abc_class, category, customers, amount, share, share / nullif(overall, 0) AS affinity FROM s
"""
RECEIPT_LINE_RECONCILIATION_SQL = f"""
WITH r AS (SELECT DISTINCT * FROM receipts WHERE datetime >= '{LINES_SINCE}'),
l AS (SELECT DISTINCT ON (line_id) * FROM receipt_lines),
a AS (SELECT doc_id, count(*) AS receipts, sum(summ) AS receipt_total, count(*) > count(summ) AS gap FROM r WHERE doc_id IS NOT NULL GROUP BY 1),
b AS (SELECT doc_id, count(*) AS lines, sum(amount) AS line_total, count(*) > count(amount) AS gap FROM l WHERE doc_id IS NOT NULL GROUP BY 1)
SELECT doc_id, coalesce(receipts, 0) AS receipts, coalesce(lines, 0) AS lines, receipt_total, line_total,
       CASE WHEN a.doc_id IS NULL THEN 'no_receipt' WHEN b.doc_id IS NULL THEN 'no_lines' WHEN a.gap OR b.gap THEN 'unclear'
            WHEN receipt_total = line_total THEN 'matched' ELSE 'different' END AS status
FROM a FULL JOIN b USING (doc_id)
"""
REFILL_REMINDERS_SQL = f"""
WITH {_OWNED_SQL},
d AS (SELECT DISTINCT card, trim(product, ' ') AS product, day FROM l JOIN o USING (doc_id)
      WHERE length(trim(product, ' ')) > 0 AND quantity >= 1),
g AS (SELECT *, day - lag(day) OVER (PARTITION BY card, product ORDER BY day) AS gap FROM d),
p AS (SELECT card, product, count(*) AS purchase_days, CAST(median(gap) AS DOUBLE) AS gap_days, max(day) AS last_bought
      FROM g GROUP BY 1, 2 HAVING count(*) >= 3),
t AS (SELECT max(day) AS today FROM v)
SELECT p.*, last_bought + CAST(floor(gap_days) AS INTEGER) AS due_on FROM p, t
WHERE last_bought + CAST(floor(gap_days) AS INTEGER) - today BETWEEN 1 AND 14
  AND card IN (SELECT card FROM ({CARD_REGISTRY_MERGE_SQL}) WHERE phone_hash IS NOT NULL AND sms_consent)
"""
