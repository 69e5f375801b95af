"""Shop matching and per-pharmacy views.

A receipt's canonical shop is the directory shop whose normalised name
(trimmed, Unicode lower case, 'ё' as 'е') equals the receipt's normalised
shop text; null or unmatched names have none. The directory is a fixed
list of pharmacies, which Spark broadcasts while its size allows, so that
the receipts are matched without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.cards import VALID, card_key, card_status, is_valid_card
from cardwise.functions.dates import month_start
from cardwise.functions.shops import shop_key
from cardwise.operators.common import share
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.schema import MONEY, WIDE_MONEY


def shop_directory(shops: DataFrame) -> DataFrame:
    """``(_shop_key, canonical_shop, city)``: one row per normalised name.

    Should two directory names normalise alike, the smallest name wins.
    """
    keyed = shops.select(shop_key("shop").alias("_shop_key"), F.struct("shop", "city").alias("_s"))
    return keyed.groupBy("_shop_key").agg(F.min("_s").alias("_s")).select(
        "_shop_key", F.col("_s.shop").alias("canonical_shop"), F.col("_s.city").alias("city")
    )


def with_canonical_shop(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Add ``canonical_shop`` and ``city`` (null when the shop text matches no pharmacy)."""
    directory = shop_directory(shops)
    return receipts.withColumn("_shop_key", shop_key("shop")).join(directory, "_shop_key", "left").drop("_shop_key")


def _valid(receipts: DataFrame) -> DataFrame:
    return receipts.filter(F.col("datetime").isNotNull() & is_valid_card("card")).withColumn("card", card_key("card"))


def home_shop(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Each valid customer's home pharmacy: the canonical shop with most of
    their valid receipts, ties to the smallest name; null when none matches.

    Receipts are first counted per ``(card, shop)`` (partial aggregation
    absorbs a hot card), then reduced per card with a min over
    ``(-count, shop)``, so no per-card window or sort is needed.
    """
    per_shop = (
        with_canonical_shop(_valid(receipts).select("card", "shop"), shops)
        .groupBy("card", "canonical_shop")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = F.min(F.when(F.col("canonical_shop").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("canonical_shop").alias("shop"))))
    return per_shop.groupBy("card").agg(best.alias("_best"), F.count("canonical_shop").alias("shops_used")).select(
        "card",
        F.col("_best.shop").alias("home_shop"),
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("bigint").alias("home_receipts"),
        F.col("shops_used").cast("bigint").alias("shops_used"),
    )


def rfm_by_home_shop(segments: DataFrame, homes: DataFrame) -> DataFrame:
    """Customers and revenue per (home shop, ABC class), with each class's share of the shop.

    The grouped table has at most (shops + 1) x 3 rows, so the per-shop
    share is a window over that small table.
    """
    joined = segments.select("card", "abc_class", "monetary").join(homes.select("card", "home_shop"), "card", "left")
    grouped = joined.groupBy("home_shop", "abc_class").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(WIDE_MONEY).alias("revenue")
    )
    per_shop = Window.partitionBy("home_shop")
    return grouped.withColumn("class_share", share(F.col("customers"), F.sum("customers").over(per_shop)))


def city_summary(receipts: DataFrame, shops: DataFrame, segments: DataFrame) -> DataFrame:
    """Receipts, revenue, loyalty-card share, customers and class A customers per city.

    One pass groups the dated, matched receipts by (city, customer) (all
    rows without a valid card share a null customer), then the classes are
    joined per customer and the result rolled up per city.
    """
    rows = with_canonical_shop(receipts.filter(F.col("datetime").isNotNull()), shops).filter(F.col("city").isNotNull())
    valid = card_status("card") == VALID
    per_pair = rows.groupBy("city", F.when(valid, card_key("card")).alias("card")).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("summ_with_disc").alias("_revenue"),
        F.count(F.when(valid, 1)).alias("_valid_rows"),
    )
    classed = per_pair.join(segments.select("card", "abc_class"), "card", "left")
    per_city = classed.groupBy("city").agg(
        F.sum("_rows").cast("bigint").alias("receipts"),
        F.coalesce(F.sum("_revenue"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
        share(F.sum("_valid_rows"), F.sum("_rows")).alias("card_share"),
        F.count("card").cast("bigint").alias("customers"),
        F.count(F.when(F.col("card").isNotNull() & (F.col("abc_class") == "A"), 1)).cast("bigint").alias("a_customers"),
    )
    return per_city


def unknown_shop_receipts(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Raw shop names (null included) that match no pharmacy, with their rows, revenue and dates."""
    rows = with_canonical_shop(receipts.select("shop", "summ_with_disc", "datetime"), shops)
    return rows.filter(F.col("canonical_shop").isNull()).groupBy("shop").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum("summ_with_disc"), F.lit(0)).cast(WIDE_MONEY).alias("revenue"),
        F.min("datetime").alias("first_seen"),
        F.max("datetime").alias("last_seen"),
    )


def offline_share_by_shop(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Per pharmacy: receipts, offline and missing cards and the offline share."""
    rows = with_canonical_shop(receipts.select("shop", "card"), shops).filter(F.col("canonical_shop").isNotNull())
    status = card_status("card")
    grouped = rows.groupBy(F.col("canonical_shop").alias("shop")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(status == "offline", 1)).alias("offline"),
        F.count(F.when(status == "missing", 1)).alias("missing"),
    )
    return grouped.withColumn("offline_share", share(F.col("offline"), F.col("receipts")))


def discount_depth(receipts: DataFrame, shops: DataFrame) -> DataFrame:
    """Per pharmacy and month: receipt totals before and after discounts, and the discount share."""
    rows = receipts.filter(
        F.col("datetime").isNotNull() & F.col("summ").isNotNull() & F.col("summ_with_disc").isNotNull()
    ).select("shop", "datetime", "summ", "summ_with_disc")
    rows = with_canonical_shop(rows, shops).filter(F.col("canonical_shop").isNotNull())
    grouped = rows.groupBy(F.col("canonical_shop").alias("shop"), month_start("datetime").alias("month")).agg(
        F.sum("summ").cast(WIDE_MONEY).alias("summ_total"),
        F.sum("summ_with_disc").cast(WIDE_MONEY).alias("net_total"),
    )
    return grouped.withColumn(
        "discount_share",
        F.when(F.col("summ_total") != 0, F.lit(1.0) - share(F.col("net_total"), F.col("summ_total"))),
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
_CANON = """
dir AS (
  SELECT replace(lower(trim(shop, ' ')), 'ё', 'е') AS k, min(shop) AS canonical_shop, arg_min(city, shop) AS city
  FROM shops GROUP BY 1
), r AS (
  SELECT receipts.*, dir.canonical_shop, dir.city,
         CASE WHEN card IS NULL OR length(trim(card, ' ')) = 0 THEN 'missing'
              WHEN regexp_matches(trim(card, ' '), '[^0-9]') THEN 'offline' ELSE 'valid' END AS card_status
  FROM receipts LEFT JOIN dir ON dir.k = replace(lower(trim(receipts.shop, ' ')), 'ё', 'е')
)
"""

HOME_SHOP_SQL = "WITH " + _CANON + """,
v AS (SELECT trim(card, ' ') AS card, canonical_shop FROM r WHERE datetime IS NOT NULL AND card_status = 'valid'),
p AS (SELECT card, canonical_shop, count(*) AS n FROM v GROUP BY 1, 2),
b AS (SELECT card, canonical_shop, n, row_number() OVER (PARTITION BY card ORDER BY n DESC, canonical_shop) AS rn
      FROM p WHERE canonical_shop IS NOT NULL)
SELECT c.card, b.canonical_shop AS home_shop, coalesce(b.n, 0) AS home_receipts,
       (SELECT count(*) FROM p WHERE p.card = c.card AND p.canonical_shop IS NOT NULL) AS shops_used
FROM (SELECT DISTINCT card FROM v) c LEFT JOIN b ON b.card = c.card AND b.rn = 1
"""

RFM_BY_HOME_SHOP_SQL = f"""
WITH h AS ({HOME_SHOP_SQL}), s AS ({SEGMENT_CUSTOMERS_SQL}),
g AS (SELECT h.home_shop, s.abc_class, count(*) AS customers, sum(s.monetary) AS revenue
      FROM s LEFT JOIN h ON h.card = s.card GROUP BY 1, 2)
SELECT home_shop, abc_class, customers, revenue,
       customers / sum(customers) OVER (PARTITION BY home_shop) AS class_share
FROM g
"""

CITY_SUMMARY_SQL = f"""
WITH s AS ({SEGMENT_CUSTOMERS_SQL}), {_CANON},
x AS (SELECT * FROM r WHERE datetime IS NOT NULL AND city IS NOT NULL),
c AS (SELECT DISTINCT city, trim(card, ' ') AS card FROM x WHERE card_status = 'valid')
SELECT a.city, a.receipts, a.revenue, a.card_share, coalesce(b.customers, 0) AS customers,
       coalesce(b.a_customers, 0) AS a_customers
FROM (SELECT city, count(*) AS receipts, coalesce(sum(summ_with_disc), 0) AS revenue,
             avg(CASE WHEN card_status = 'valid' THEN 1.0 ELSE 0.0 END) AS card_share
      FROM x GROUP BY city) a
LEFT JOIN (SELECT c.city, count(*) AS customers, count(*) FILTER (WHERE s.abc_class = 'A') AS a_customers
           FROM c LEFT JOIN s ON s.card = c.card GROUP BY c.city) b ON a.city = b.city
"""

UNKNOWN_SHOP_RECEIPTS_SQL = "WITH " + _CANON + """
SELECT shop, count(*) AS rows, coalesce(sum(summ_with_disc), 0) AS revenue,
       min(datetime) AS first_seen, max(datetime) AS last_seen
FROM r WHERE canonical_shop IS NULL GROUP BY shop
"""

OFFLINE_SHARE_BY_SHOP_SQL = "WITH " + _CANON + """
SELECT canonical_shop AS shop, count(*) AS receipts,
       count(*) FILTER (WHERE card_status = 'offline') AS offline,
       count(*) FILTER (WHERE card_status = 'missing') AS missing,
       count(*) FILTER (WHERE card_status = 'offline') / count(*) AS offline_share
FROM r WHERE canonical_shop IS NOT NULL GROUP BY 1
"""

DISCOUNT_DEPTH_SQL = "WITH " + _CANON + """
SELECT canonical_shop AS shop, CAST(date_trunc('month', datetime) AS DATE) AS month,
       sum(summ) AS summ_total, sum(summ_with_disc) AS net_total,
       CASE WHEN sum(summ) <> 0 THEN 1 - CAST(sum(summ_with_disc) AS DOUBLE) / CAST(sum(summ) AS DOUBLE) END AS discount_share
FROM r WHERE canonical_shop IS NOT NULL AND datetime IS NOT NULL AND summ IS NOT NULL AND summ_with_disc IS NOT NULL
GROUP BY 1, 2
"""

__all__ = [
    "shop_directory",
    "with_canonical_shop",
    "home_shop",
    "rfm_by_home_shop",
    "city_summary",
    "unknown_shop_receipts",
    "offline_share_by_shop",
    "discount_depth",
    "MONEY",
]
