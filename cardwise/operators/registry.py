"""The card registry: current versions, reachability and matching with buyers.

The registry export holds one row per card version (consent changes add a
version) plus some exact repeats. The current row of a card is the version
with the latest ``updated_at``; it is found with one aggregation over a
struct ordered by ``updated_at``, without a per-card window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.campaigns import CAMPAIGN_MAILING_SQL
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.schema import CARDS_SCHEMA, WIDE_MONEY

_ATTRS = ["issued_on", "issue_shop", "phone_hash", "sms_consent", "birth_year"]
# Birth years outside this range are junk entries of the registry.
BIRTH_YEAR_RANGE = (1910, 2010)


def current_cards(cards: DataFrame) -> DataFrame:
    """One row per card: the version with the greatest ``updated_at``, and ``versions``,
    the number of distinct rows of the card. Idempotent and order-independent."""
    distinct = cards.select(*CARDS_SCHEMA.fieldNames()).distinct()
    latest = F.max(F.struct("updated_at", *_ATTRS)).alias("_v")
    return distinct.groupBy("card").agg(latest, F.count(F.lit(1)).alias("versions")).select(
        "card", *[F.col(f"_v.{c}").alias(c) for c in _ATTRS], F.col("_v.updated_at").alias("updated_at"), "versions"
    )


def reachable_flag() -> Column:
    """A phone is known and SMS consent is true."""
    return F.col("phone_hash").isNotNull() & F.coalesce(F.col("sms_consent"), F.lit(False))


def reachable_audience(segments: DataFrame, current: DataFrame) -> DataFrame:
    """Per ABC class: customers, registered, with a phone, reachable by SMS and the reachable share."""
    joined = segments.select("card", "abc_class").join(
        current.select("card", F.lit(True).alias("_registered"), "phone_hash", "sms_consent"), "card", "left"
    )
    grouped = joined.groupBy("abc_class").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_registered").alias("registered"),
        F.count("phone_hash").alias("with_phone"),
        F.count(F.when(reachable_flag(), 1)).alias("reachable"),
    )
    return grouped.withColumn("reachable_share", F.try_divide(F.col("reachable").cast("double"), F.col("customers").cast("double")))


def registered_never_bought(current: DataFrame, customers: DataFrame) -> DataFrame:
    """Current registry cards that equal no valid customer key."""
    return current.join(customers.select("card"), "card", "left_anti").select(
        "card", "issued_on", "issue_shop", "sms_consent", reachable_flag().alias("reachable")
    )


def unregistered_buyers(segments: DataFrame, cards: DataFrame) -> DataFrame:
    """Valid customers whose card is absent from the registry (exact match)."""
    return segments.join(cards.select("card"), "card", "left_anti").select("card", "frequency", "monetary", "abc_class")


def segment_birth_decade(segments: DataFrame, current: DataFrame) -> DataFrame:
    """Customers and spend per (ABC class, birth decade); ``unknown`` for junk, missing or unregistered."""
    lo, hi = BIRTH_YEAR_RANGE
    joined = segments.select("card", "abc_class", "monetary").join(current.select("card", "birth_year"), "card", "left")
    by = F.col("birth_year")
    decade = F.when(by.between(lo, hi), (F.floor(by / 10) * 10).cast("int").cast("string")).otherwise("unknown")
    return joined.groupBy("abc_class", decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(WIDE_MONEY).alias("monetary")
    )


def consented_mailing_list(mailing: DataFrame, current: DataFrame) -> DataFrame:
    """Mailing rows of customers with a current registry row, a phone and SMS consent, with the phone token."""
    ok = current.filter(reachable_flag()).select("card", "phone_hash")
    return mailing.join(ok, "card", "inner").select("card", "campaign", "offer", "phone_hash")


# Reference SQL (DuckDB dialect) of the queries in this module.
CARD_REGISTRY_MERGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM cards),
r AS (SELECT d.*, row_number() OVER (PARTITION BY card ORDER BY updated_at DESC, issued_on DESC, issue_shop DESC,
             phone_hash DESC, sms_consent DESC, birth_year DESC) AS rn,
             count(*) OVER (PARTITION BY card) AS versions FROM d)
SELECT card, issued_on, issue_shop, phone_hash, sms_consent, birth_year, updated_at, versions FROM r WHERE rn = 1
"""
_CUR = f"({CARD_REGISTRY_MERGE_SQL})"
_SEG = f"({SEGMENT_CUSTOMERS_SQL})"
REACHABLE_AUDIENCE_SQL = f"""
SELECT abc_class, count(*) AS customers, count(c.card) AS registered, count(c.phone_hash) AS with_phone,
       count(*) FILTER (WHERE c.phone_hash IS NOT NULL AND c.sms_consent) AS reachable,
       count(*) FILTER (WHERE c.phone_hash IS NOT NULL AND c.sms_consent) / count(*) AS reachable_share
FROM {_SEG} s LEFT JOIN {_CUR} c USING (card) GROUP BY abc_class
"""
REGISTERED_NEVER_BOUGHT_SQL = f"""
SELECT card, issued_on, issue_shop, sms_consent, phone_hash IS NOT NULL AND coalesce(sms_consent, false) AS reachable
FROM {_CUR} c WHERE card NOT IN (SELECT card FROM {_SEG})
"""
UNREGISTERED_BUYERS_SQL = f"""
SELECT card, frequency, monetary, abc_class FROM {_SEG} s
WHERE NOT EXISTS (SELECT 1 FROM cards c WHERE c.card = s.card)
"""
SEGMENT_BIRTH_DECADE_SQL = f"""
SELECT abc_class,
       CASE WHEN birth_year BETWEEN 1910 AND 2010 THEN CAST(CAST(floor(birth_year / 10) * 10 AS INTEGER) AS VARCHAR)
            ELSE 'unknown' END AS decade,
       count(*) AS customers, sum(monetary) AS monetary
FROM {_SEG} s LEFT JOIN {_CUR} c USING (card) GROUP BY 1, 2
"""
CONSENTED_MAILING_LIST_SQL = f"""
SELECT m.card, m.campaign, m.offer, c.phone_hash
FROM ({CAMPAIGN_MAILING_SQL}) m JOIN {_CUR} c ON c.card = m.card
WHERE c.phone_hash IS NOT NULL AND c.sms_consent
"""
