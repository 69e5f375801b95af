"""RFM scores, RFM codes and ABC classes.

With ``N`` customers and ``worse`` the number strictly worse on a metric
(more days since the last purchase, fewer purchases, less spend), a score is
``1 + floor(levels * worse / N)``: equal values share a score, 5 is best, and
a level may be empty when many customers tie. ABC uses Monetary alone:
class A when ``100 * worse >= 80 * N``, else B when ``100 * worse >= 50 * N``,
else C (shares 20 / 30 / 50 of customers, ties on a boundary taking the
lower class).

Both are evaluated as cut-points, the least value that reaches each score or
class, found by the exact distributed ranking in
:mod:`cardwise.operators.ranking`. The cut-points form one small row that is
broadcast to every customer; the customer table is never re-shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import with_constants
from cardwise.operators.metrics import customer_totals
from cardwise.operators.ranking import Metric, count_met, key_to_value, least_key_reaching, ranked_values
from cardwise.schema import MONEY

# Recency is ranked on the date of the last purchase: a later date is better,
# and the ranking does not depend on the reference date it is counted to.
RECENCY = Metric("r", "_last_day", higher_is_better=True)
FREQUENCY = Metric("f", "frequency", higher_is_better=True)
MONETARY = Metric("m", "monetary", higher_is_better=True)
RFM = (RECENCY, FREQUENCY, MONETARY)
_TYPES = {"r": T.IntegerType(), "f": T.LongType(), "m": MONEY}

DEFAULT_LEVELS = 5
DEFAULT_SHARES = (20, 30, 50)

SEGMENT_COLUMNS = [
    "card",
    "last_purchase",
    "recency_days",
    "frequency",
    "monetary",
    "r_score",
    "f_score",
    "m_score",
    "rfm_code",
    "abc_class",
]


def check_levels(levels: int) -> int:
    if not isinstance(levels, int) or isinstance(levels, bool) or not 2 <= levels <= 9:
        raise ValueError(f"levels must be an integer from 2 to 9, got {levels!r}")
    return levels


def check_shares(shares: tuple[int, int, int]) -> tuple[int, int, int]:
    if len(shares) != 3 or any(s <= 0 for s in shares) or sum(shares) != 100:
        raise ValueError(f"ABC shares must be three positive percentages summing to 100, got {shares!r}")
    return tuple(int(s) for s in shares)


def _cut_name(metric: str, label) -> str:
    return f"_{metric}_cut_{label}"


def _with_day(customers: DataFrame) -> DataFrame:
    return customers.withColumn("_last_day", F.unix_date(F.to_date("last_purchase")))


def cutpoint_row(
    customers: DataFrame,
    levels: int = DEFAULT_LEVELS,
    shares: tuple[int, int, int] | None = DEFAULT_SHARES,
    by: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """One row per ``by`` group with every cut-point as a column.

    ``customers`` holds ``last_purchase``, ``frequency`` and ``monetary``.
    Columns: ``_r_cut_s`` (least last-purchase day, as epoch days, reaching
    R score s), ``_f_cut_s``, ``_m_cut_s`` for s in 2..levels, ``_m_cut_A``
    and ``_m_cut_B`` (least Monetary of classes A and B, when ``shares`` is
    given) and ``_max_day``, the latest purchase day of the group.
    """
    check_levels(levels)
    # Keep the metrics in the customers' column order, so the pruned
    # aggregate below matches the one that feeds the final projection and
    # Spark reuses a single receipt shuffle for both.
    ordered = [F.unix_date(F.to_date("last_purchase")).alias("_last_day") if c == "last_purchase" else F.col(c) for c in customers.columns]
    ranked = ranked_values(customers.select(*ordered), list(RFM), by=by, buckets=buckets)
    aggs = [F.max(F.when(F.col("metric") == "r", F.col("key"))).cast("int").alias("_max_day")]
    for m in RFM:
        for s in range(2, levels + 1):
            aggs.append(key_to_value(least_key_reaching(m.name, s - 1, levels), m, _TYPES[m.name]).alias(_cut_name(m.name, s)))
    if shares is not None:
        a, b, _ = check_shares(shares)
        aggs.append(key_to_value(least_key_reaching("m", 100 - a, 100), MONETARY, MONEY).alias(_cut_name("m", "A")))
        aggs.append(key_to_value(least_key_reaching("m", 100 - a - b, 100), MONETARY, MONEY).alias(_cut_name("m", "B")))
    by = list(by)
    if by:
        return ranked.groupBy(*by).agg(*aggs)
    return ranked.agg(*aggs)


def _attach(customers: DataFrame, cuts: DataFrame, by: list[str]) -> DataFrame:
    if by:
        # One row per snapshot date: bounded by the calendar, and a shuffle on
        # so few keys would put all customers of a date into one task.
        return customers.join(F.broadcast(cuts), by, "left")
    # A single row of boundaries, attached as constants.
    return with_constants(customers, cuts)


def _score(metric: Metric, levels: int) -> Column:
    cuts = [F.col(_cut_name(metric.name, s)) for s in range(2, levels + 1)]
    return (F.lit(1) + count_met(F.col(metric.column), cuts, metric)).cast("int")


def abc_expr() -> Column:
    m = F.col("monetary")
    a, b = F.col(_cut_name("m", "A")), F.col(_cut_name("m", "B"))
    return (
        F.when(F.coalesce(m >= a, F.lit(False)), F.lit("A"))
        .when(F.coalesce(m >= b, F.lit(False)), F.lit("B"))
        .otherwise(F.lit("C"))
    )


def rfm_code(scored: DataFrame) -> DataFrame:
    """Add ``rfm_code``: the R, F and M scores as three digits, ``"111"`` to ``"555"``."""
    return scored.withColumn(
        "rfm_code",
        F.concat(F.col("r_score").cast("string"), F.col("f_score").cast("string"), F.col("m_score").cast("string")),
    )


def _as_of_expr(as_of) -> Column:
    """The reference date: a given date, an ``as_of`` column, or the group's latest purchase day."""
    if as_of is None:
        return F.date_from_unix_date(F.col("_max_day"))
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(as_of).cast("date")


def score_customers(
    customers: DataFrame,
    levels: int = DEFAULT_LEVELS,
    shares: tuple[int, int, int] | None = DEFAULT_SHARES,
    as_of=None,
    by: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``recency_days``, ``r_score``, ``f_score``, ``m_score``,
    ``rfm_code`` and (with ``shares``) ``abc_class`` to per-card totals.

    ``customers`` holds ``last_purchase``, ``frequency`` and ``monetary``.
    Ranking runs within ``by`` groups, one per snapshot date; ``as_of`` is a date, a Column, or
    None for the latest purchase date of the group.
    """
    by = list(by)
    cuts = cutpoint_row(customers, levels, shares, by=by, buckets=buckets)
    joined = _attach(_with_day(customers), cuts, by)
    out = joined.select(
        *customers.columns,
        F.datediff(_as_of_expr(as_of), F.to_date("last_purchase")).alias("recency_days"),
        _score(RECENCY, levels).alias("r_score"),
        _score(FREQUENCY, levels).alias("f_score"),
        _score(MONETARY, levels).alias("m_score"),
        *([abc_expr().alias("abc_class")] if shares is not None else []),
    )
    return rfm_code(out)


def customer_metrics(receipts: DataFrame, as_of=None) -> DataFrame:
    """Valid receipts (dated on or before ``as_of`` when given) aggregated per card."""
    return customer_totals(valid_receipts(receipts, as_of))


def segment_customers(
    receipts: DataFrame,
    as_of=None,
    levels: int = DEFAULT_LEVELS,
    shares: tuple[int, int, int] = DEFAULT_SHARES,
    buckets: int | None = None,
) -> DataFrame:
    """The four-step segmentation: metrics, scores, RFM code and ABC class per valid card.

    Receipts with an invalid card or no datetime are dropped before
    aggregating; given ``as_of``, receipts dated after it are dropped too and
    recency counts to it, otherwise to the latest valid purchase date.
    """
    check_levels(levels)
    check_shares(shares)
    customers = customer_metrics(receipts, as_of)
    return score_customers(customers, levels, shares, as_of=as_of, buckets=buckets).select(*SEGMENT_COLUMNS)


def abc_classes(customers: DataFrame, shares: tuple[int, int, int] = DEFAULT_SHARES) -> DataFrame:
    """Add ``abc_class`` by Monetary alone: A top ``shares[0]`` % of customers,
    B the next ``shares[1]`` %, C the rest (ties take the lower class)."""
    a, b, _ = check_shares(shares)
    ranked = ranked_values(customers, [MONETARY])
    cuts = ranked.agg(
        key_to_value(least_key_reaching("m", 100 - a, 100), MONETARY, MONEY).alias(_cut_name("m", "A")),
        key_to_value(least_key_reaching("m", 100 - a - b, 100), MONETARY, MONEY).alias(_cut_name("m", "B")),
    )
    return with_constants(customers, cuts).select(*customers.columns, abc_expr().alias("abc_class"))


def score_cutpoints(receipts: DataFrame, levels: int = DEFAULT_LEVELS, as_of=None) -> DataFrame:
    """One row per score 2..levels: the largest recency, least frequency and
    least monetary that still reach that score (null when nobody does)."""
    check_levels(levels)
    cuts = cutpoint_row(customer_metrics(receipts, as_of), levels, shares=None)
    ref = _as_of_expr(as_of)
    rows = F.array(
        *[
            F.struct(
                F.lit(s).cast("int").alias("score"),
                F.datediff(ref, F.date_from_unix_date(F.col(_cut_name("r", s)))).alias("max_recency_days"),
                F.col(_cut_name("f", s)).alias("min_frequency"),
                F.col(_cut_name("m", s)).alias("min_monetary"),
            )
            for s in range(2, levels + 1)
        ]
    )
    return cuts.select(F.inline(rows))


def _cuts_from_table(cutpoints: DataFrame, levels: int, as_of: Column) -> DataFrame:
    """Pivot a ``score_cutpoints`` table (at most ``levels - 1`` rows) into one row.

    The recency bound becomes the least last-purchase day reaching the score.
    """
    aggs = []
    for s in range(2, levels + 1):
        hit = F.col("score") == F.lit(s)
        aggs += [
            F.max(F.when(hit, F.col("max_recency_days"))).cast("int").alias(f"_r_days_{s}"),
            F.max(F.when(hit, F.col("min_frequency"))).cast("bigint").alias(_cut_name("f", s)),
            F.max(F.when(hit, F.col("min_monetary"))).cast(MONEY).alias(_cut_name("m", s)),
        ]
    return cutpoints.agg(*aggs)


def rfm_scores(
    receipts: DataFrame,
    levels: int = DEFAULT_LEVELS,
    cutpoints: DataFrame | None = None,
    as_of=None,
) -> DataFrame:
    """Per valid card its metrics and R, F, M scores 1..levels.

    Scores come from the exact ranking, or from a caller's fixed
    ``cutpoints`` table shaped like :func:`score_cutpoints`' output.
    """
    check_levels(levels)
    customers = customer_metrics(receipts, as_of)
    if cutpoints is None:
        scored = score_customers(customers, levels, shares=None, as_of=as_of)
    else:
        if as_of is None:
            ref = customers.agg(F.max(F.to_date("last_purchase")).alias("_ref"))
            base = with_constants(customers, ref)
        else:
            base = customers.withColumn("_ref", F.lit(as_of).cast("date"))
        base = base.withColumn("recency_days", F.datediff(F.col("_ref"), F.to_date("last_purchase")))
        cuts = _cuts_from_table(cutpoints, levels, F.col("_ref"))
        joined = with_constants(base, cuts)
        r_met = F.lit(0)
        for s in range(2, levels + 1):
            r_met = r_met + F.when(F.coalesce(F.col("recency_days") <= F.col(f"_r_days_{s}"), F.lit(False)), 1).otherwise(0)
        scored = joined.select(
            *base.columns,
            (F.lit(1) + r_met).cast("int").alias("r_score"),
            _score(FREQUENCY, levels).alias("f_score"),
            _score(MONETARY, levels).alias("m_score"),
        )
    return scored.select("card", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


def rfm_tiers(receipts: DataFrame, as_of=None) -> DataFrame:
    """The classic three-level variant: High (3), Medium (2) or Low (1) per metric."""
    return customer_tiers(customer_metrics(receipts, as_of), as_of)


def customer_tiers(customers: DataFrame, as_of=None) -> DataFrame:
    """``rfm_tiers`` from the totals per card."""
    scored = score_customers(customers, levels=3, shares=None, as_of=as_of)

    def label(c: str) -> Column:
        return F.when(F.col(c) == 3, "High").when(F.col(c) == 2, "Medium").otherwise("Low")

    return scored.select(
        "card",
        F.col("r_score").alias("r_tier"),
        F.col("f_score").alias("f_tier"),
        F.col("m_score").alias("m_tier"),
        F.col("rfm_code").alias("tier_code"),
        label("r_score").alias("r_label"),
        label("f_score").alias("f_label"),
        label("m_score").alias("m_label"),
    )


def _segments_sql(as_of: str | None = None, levels: int = DEFAULT_LEVELS) -> str:
    """Reference SQL (DuckDB dialect) of the segmentation, ranking with ``rank()``."""
    date_filter = f"AND CAST(datetime AS DATE) <= DATE '{as_of}'" if as_of else ""
    ref = f"DATE '{as_of}'" if as_of else "(SELECT max(CAST(last_purchase AS DATE)) FROM c)"
    return f"""
WITH v AS (
  SELECT trim(card, ' ') AS card, datetime, summ_with_disc FROM receipts
  WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0
    AND NOT regexp_matches(trim(card, ' '), '[^0-9]') {date_filter}
), c AS (
  SELECT card, max(datetime) AS last_purchase, count(*) AS frequency,
         coalesce(sum(summ_with_disc), 0) AS monetary
  FROM v GROUP BY card
), m AS (
  SELECT c.*, CAST(date_diff('day', CAST(last_purchase AS DATE), {ref}) AS INTEGER) AS recency_days FROM c
), w AS (
  SELECT m.*, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days DESC) - 1 AS wr,
         rank() OVER (ORDER BY frequency) - 1 AS wf,
         rank() OVER (ORDER BY monetary) - 1 AS wm
  FROM m
), s AS (
  SELECT w.*, CAST(1 + ({levels} * wr) // n AS INTEGER) AS r_score,
         CAST(1 + ({levels} * wf) // n AS INTEGER) AS f_score,
         CAST(1 + ({levels} * wm) // n AS INTEGER) AS m_score
  FROM w
)
SELECT card, last_purchase, recency_days, frequency, monetary, r_score, f_score, m_score,
       CAST(r_score AS VARCHAR) || CAST(f_score AS VARCHAR) || CAST(m_score AS VARCHAR) AS rfm_code,
       CASE WHEN 100 * wm >= 80 * n THEN 'A' WHEN 100 * wm >= 50 * n THEN 'B' ELSE 'C' END AS abc_class
FROM s
"""


# Reference SQL (DuckDB dialect) of each query in this module.
SEGMENT_CUSTOMERS_SQL = _segments_sql()

RFM_SCORES_SQL = f"""
SELECT card, recency_days, frequency, monetary, r_score, f_score, m_score
FROM ({SEGMENT_CUSTOMERS_SQL})
"""

RFM_TIERS_SQL = f"""
SELECT card, r_score AS r_tier, f_score AS f_tier, m_score AS m_tier, rfm_code AS tier_code,
       CASE r_score WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS r_label,
       CASE f_score WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS f_label,
       CASE m_score WHEN 3 THEN 'High' WHEN 2 THEN 'Medium' ELSE 'Low' END AS m_label
FROM ({_segments_sql(levels=3)})
"""

SCORE_CUTPOINTS_SQL = f"""
WITH seg AS ({SEGMENT_CUSTOMERS_SQL}), s(score) AS (VALUES (2), (3), (4), (5))
SELECT s.score,
       (SELECT max(recency_days) FROM seg WHERE r_score >= s.score) AS max_recency_days,
       (SELECT min(frequency) FROM seg WHERE f_score >= s.score) AS min_frequency,
       (SELECT min(monetary) FROM seg WHERE m_score >= s.score) AS min_monetary
FROM s
"""

ABC_CLASSES_SQL = f"SELECT card, monetary, abc_class FROM ({SEGMENT_CUSTOMERS_SQL})"
RFM_CODE_SQL = f"SELECT card, r_score, f_score, m_score, rfm_code FROM ({SEGMENT_CUSTOMERS_SQL})"
