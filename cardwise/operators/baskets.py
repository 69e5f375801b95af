"""Cross-selling: what else goes into the baskets of people who buy the same.

A basket is a document number with its distinct products. Every basket is one
row, so products are paired without a join, each pair once, and the pairs are
counted before they are shuffled: what moves is bounded by the catalogue, not
by large baskets or popular products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.operators.campaigns import AUDIENCE_GROW_SQL
from cardwise.operators.cards import valid_receipts
from cardwise.operators.lines import purchases

LEAST_TOGETHER = 10


def baskets(lines: DataFrame) -> DataFrame:
    """One row per document number: ``products``, distinct and in code-point order."""
    bought = purchases(lines).filter("doc_id IS NOT NULL")
    return bought.groupBy("doc_id").agg(F.array_sort(F.collect_set("product")).alias("products"))


def product_pairs(basket: DataFrame, least_together: int = LEAST_TOGETHER) -> DataFrame:
    """Products ``a`` and ``b`` of at least ``least_together`` common baskets, and the share of a's baskets with b."""
    alone = basket.select(F.explode("products").alias("a")).groupBy("a").agg(F.count(F.lit(1)).alias("with_a"))
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    each = basket.select("products", F.posexplode("products").alias("at", "a"))
    counted = each.select("a", F.explode(later).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
    often = counted.filter(F.col("together") >= least_together)
    both = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    directed = often.select("together", F.inline(both))
    return directed.join(alone, "a").select("a", "b", (F.col("together") / F.col("with_a")).alias("confidence"))


def cross_sell_offers(lines: DataFrame, receipts: DataFrame, audience: DataFrame, least_together: int = LEAST_TOGETHER) -> DataFrame:
    """The product each customer of ``audience`` is most likely to add, and the product that suggests it.

    Nobody is offered what they have bought. Of m products that a customer
    has, at most m - 1 can be among a product's best partners, so looking at
    the first m partners finds the best new one.
    """
    basket = baskets(lines)
    best_first = F.array_sort(F.collect_list(F.struct((-F.col("confidence")).alias("order"), "b")))
    partners = product_pairs(basket, least_together).groupBy("a").agg(best_first.alias("partners"))

    # Products are gathered per card before the audience is picked: a busy card is then one row.
    documents = valid_receipts(receipts).select("card", "doc_id").join(basket, "doc_id")
    histories = documents.select("card", F.explode("products").alias("product")).groupBy("card").agg(F.collect_set("product").alias("bought"))
    bought = histories.join(audience.select("card"), "card", "left_semi")
    suggested = bought.select("card", "bought", F.explode("bought").alias("a")).join(partners, "a")
    nearest = F.slice("partners", 1, F.size("bought"))
    new = F.get(F.array_except(nearest["b"], "bought"), F.lit(0))
    offers = suggested.select("card", "a", "partners", new.alias("b")).filter("b IS NOT NULL")
    confidence = -F.get(F.col("partners.order"), (F.array_position(F.col("partners.b"), F.col("b")) - 1).cast("int"))
    best = F.row_number().over(Window.partitionBy("card").orderBy(F.col("confidence").desc(), "b", "a"))
    ranked = offers.withColumn("confidence", confidence).drop("partners").withColumn("_rank", best).filter("_rank = 1")
    return ranked.select("card", F.col("b").alias("product"), F.col("a").alias("because_of"), "confidence")


# Reference SQL (DuckDB dialect) of the query in this module.
CROSS_SELL_OFFERS_SQL = f"""
WITH l AS (SELECT DISTINCT ON (line_id) * FROM receipt_lines),
b AS (SELECT DISTINCT doc_id, trim(product, ' ') AS product FROM l
      WHERE doc_id IS NOT NULL AND length(trim(product, ' ')) > 0 AND quantity >= 1),
n AS (SELECT product, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT x.product AS a, y.product AS b, count(*) / any_value(n.n) AS confidence
      FROM b x JOIN b y ON x.doc_id = y.doc_id AND x.product <> y.product JOIN n ON n.product = x.product
      GROUP BY 1, 2 HAVING count(*) >= {LEAST_TOGETHER}),
h AS (SELECT DISTINCT trim(r.card, ' ') AS card, b.product FROM receipts r JOIN b USING (doc_id)
      WHERE datetime IS NOT NULL AND trim(r.card, ' ') IN (SELECT card FROM ({AUDIENCE_GROW_SQL})))
SELECT DISTINCT ON (h.card) h.card, p.b AS product, p.a AS because_of, p.confidence
FROM h JOIN p ON p.a = h.product ANTI JOIN h k ON k.card = h.card AND k.product = p.b
ORDER BY h.card, confidence DESC, p.b, p.a
"""
