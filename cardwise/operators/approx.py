"""Approximate counts, percentiles and scores for very large bases.

Each operator is one pass of mergeable sketches (HyperLogLog for distinct
counts, Greenwald-Khanna for quantiles): tasks build partial sketches and
only the small sketches are merged, with no customer-sized shuffle for the
ranking. Error bounds are stated per operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.operators.common import with_constants
from cardwise.operators.cards import valid_receipts
from cardwise.operators.scoring import FREQUENCY, MONETARY, RECENCY, _with_day
from cardwise.operators.shops import with_canonical_shop
from cardwise.functions.dates import month_start
from cardwise.schema import MONEY

PERCENTILES = (0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
# Greenwald-Khanna accuracy: rank error at most 1 / ACCURACY of the customers.
ACCURACY = 10000
# Log2 of the HLL sketch size: relative standard error about 1.04 / sqrt(2^14).
HLL_LG_K = 14


def approx_customer_count(receipts: DataFrame, shops: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per (pharmacy, month): estimated distinct valid customers and the exact valid receipts.

    Uses DataSketches HLL sketches (``hll_sketch_agg``): small groups are
    kept as exact coupon lists, and with ``lg_k = 14`` the relative standard
    error of large groups is about 0.8%, so 5% is about six standard
    errors. The sketches are mergeable, so shop-month sketches can be rolled
    up to cities or quarters without rereading receipts.
    """
    rows = with_canonical_shop(valid_receipts(receipts).select("card", "shop", "datetime"), shops)
    return rows.filter(F.col("canonical_shop").isNotNull()).groupBy(
        F.col("canonical_shop").alias("shop"), month_start("datetime").alias("month")
    ).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("card", lg_k)).cast("bigint").alias("customers"),
        F.count(F.lit(1)).alias("receipts"),
    )


def approx_monetary_percentiles(customers: DataFrame, qs=PERCENTILES, accuracy: int = ACCURACY) -> DataFrame:
    """One row per ``q``: a customer's spend whose rank is within ``N / accuracy`` of ``ceil(q N)``."""
    pct = customers.agg(F.percentile_approx("monetary", list(qs), accuracy).alias("_v"))
    rows = F.array(*[F.struct(F.lit(float(q)).alias("q"), F.col("_v")[i].cast(MONEY).alias("value")) for i, q in enumerate(qs)])
    return pct.select(F.inline(rows))


def approx_rfm_scores(customers: DataFrame, levels: int = 5, accuracy: int = ACCURACY) -> DataFrame:
    """R, F and M scores 1..levels from approximate quantile boundaries.

    For boundary j the cut is the approximate quantile c_j at j / levels of
    the oriented metric, and a customer reaches score j + 1 when its value
    is strictly above c_j. The strict comparison keeps tied values together
    (equal values, equal scores; better values never score lower), and a
    score differs from the exact one only for customers whose count of
    strictly worse customers lies within ``N / accuracy`` of ``j N / levels``.
    ``customers`` holds ``last_purchase``, ``frequency``, ``monetary`` and ``recency_days``.
    """
    probs = [j / levels for j in range(1, levels)]
    base = _with_day(customers)
    metrics = (RECENCY, FREQUENCY, MONETARY)
    cuts = base.agg(*[F.percentile_approx(m.key(), probs, accuracy).alias(f"_c_{m.name}") for m in metrics])
    # One row of at most 3 x (levels - 1) values, attached as constants.
    joined = with_constants(base, cuts)

    def score(m) -> F.Column:
        key = m.key()
        total = F.lit(1)
        for i in range(levels - 1):
            total = total + F.when(key > F.col(f"_c_{m.name}")[i], 1).otherwise(0)
        return total.cast("int")

    return joined.select(
        "card", "recency_days", "frequency", "monetary",
        score(RECENCY).alias("r_score"), score(FREQUENCY).alias("f_score"), score(MONETARY).alias("m_score"),
    )
