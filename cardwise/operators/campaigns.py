"""Campaign audiences and mailing lists.

Four marketing goals, each a filter over the segments table:

* ``retain``: loyal customers, class A and active;
* ``winback``: dormant valuable customers, class A or B, not active;
* ``grow``: active customers of class B or C, to raise the receipt value;
* ``convert``: one-time buyers of class C, to make them regulars.

Active means ``r_score >= active_from`` (3 on the five-level scale); a
one-time buyer has exactly one valid receipt. ``assign_campaigns`` gives each
customer the first goal that applies in the order retain, winback, convert,
grow, or ``none``. All of it is narrow per-row work: no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL

CAMPAIGNS = ("retain", "winback", "convert", "grow")
AUDIENCE_COLUMNS = ["card", "recency_days", "frequency", "monetary", "rfm_code", "abc_class"]
SUBGROUP_COLUMNS = ["card", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score", "rfm_code", "abc_class"]
# The preset narrow group: active but low-spending (R 3-5, F 3-5, M 1-2).
ACTIVE_LOW_SPEND = ((3, 5), (3, 5), (1, 2))


def _active(active_from: int) -> Column:
    return F.col("r_score") >= F.lit(active_from)


def retain_condition(active_from: int = 3) -> Column:
    return (F.col("abc_class") == "A") & _active(active_from)


def winback_condition(active_from: int = 3) -> Column:
    return F.col("abc_class").isin("A", "B") & ~_active(active_from)


def grow_condition(active_from: int = 3) -> Column:
    return F.col("abc_class").isin("B", "C") & _active(active_from)


def convert_condition() -> Column:
    return (F.col("abc_class") == "C") & (F.col("frequency") == 1)


def audience_retain(scored: DataFrame, active_from: int = 3) -> DataFrame:
    """Class A customers who are active."""
    return scored.filter(retain_condition(active_from)).select(*AUDIENCE_COLUMNS)


def audience_winback(scored: DataFrame, active_from: int = 3) -> DataFrame:
    """Class A or B customers who are dormant."""
    return scored.filter(winback_condition(active_from)).select(*AUDIENCE_COLUMNS)


def audience_grow(scored: DataFrame, active_from: int = 3) -> DataFrame:
    """Active class B or C customers, one-time buyers included."""
    return scored.filter(grow_condition(active_from)).select(*AUDIENCE_COLUMNS)


def audience_convert(scored: DataFrame) -> DataFrame:
    """Class C customers with exactly one valid receipt, whatever their recency."""
    return scored.filter(convert_condition()).select(*AUDIENCE_COLUMNS)


def campaign_expr(active_from: int = 3) -> Column:
    """The first campaign that applies, in priority order, else ``none``."""
    return (
        F.when(retain_condition(active_from), "retain")
        .when(winback_condition(active_from), "winback")
        .when(convert_condition(), "convert")
        .when(grow_condition(active_from), "grow")
        .otherwise("none")
    )


def with_campaign(scored: DataFrame, active_from: int = 3) -> DataFrame:
    """Add ``campaign`` to the segments table."""
    return scored.withColumn("campaign", campaign_expr(active_from))


def assign_campaigns(scored: DataFrame, active_from: int = 3) -> DataFrame:
    """One campaign (or ``none``) per customer."""
    return with_campaign(scored, active_from).select("card", "r_score", "frequency", "abc_class", "campaign")


def select_subgroup(scored: DataFrame, r=(3, 5), f=(3, 5), m=(1, 2)) -> DataFrame:
    """Customers whose R, F and M scores all lie in inclusive ranges.

    The default is the preset "active but low-spending" group. An empty
    range (low above high) selects nobody.
    """
    cond = F.lit(True)
    for name, (lo, hi) in (("r_score", r), ("f_score", f), ("m_score", m)):
        cond = cond & F.col(name).between(lo, hi)
    return scored.filter(cond).select(*SUBGROUP_COLUMNS)


def check_offers(offers: DataFrame) -> DataFrame:
    """Fail when a campaign appears more than once in the offers table.

    Offers are a short caller-supplied table (one row per campaign); the
    check reads it once.
    """
    dup = offers.groupBy("campaign").count().filter(F.col("count") > 1).limit(1).collect()
    if dup:
        raise ValueError(f"offers repeats campaign {dup[0]['campaign']!r}")
    return offers


def mailing_list(assigned: DataFrame, offers: DataFrame) -> DataFrame:
    """Attach each campaign's offer; customers with ``none`` or no offer drop out.

    Campaign names match exactly (case-sensitive). The offers table is
    validated first; Spark broadcasts it while its size allows.
    """
    offers = check_offers(offers.select("campaign", "offer"))
    return assigned.join(offers, "campaign", "inner")


def campaign_mailing(scored: DataFrame, offers: DataFrame, active_from: int = 3) -> DataFrame:
    """The mailing rows: card, campaign, offer, rfm_code and abc_class."""
    assigned = with_campaign(scored, active_from).filter(F.col("campaign") != "none")
    return mailing_list(assigned, offers).select("card", "campaign", "offer", "rfm_code", "abc_class")


# Reference SQL (DuckDB dialect) of the queries in this module.
_SEG = f"({SEGMENT_CUSTOMERS_SQL})"
CAMPAIGN_SQL_EXPR = (
    "CASE WHEN abc_class = 'A' AND r_score >= 3 THEN 'retain' "
    "WHEN abc_class IN ('A', 'B') AND r_score <= 2 THEN 'winback' "
    "WHEN abc_class = 'C' AND frequency = 1 THEN 'convert' "
    "WHEN abc_class IN ('B', 'C') AND r_score >= 3 THEN 'grow' ELSE 'none' END"
)
_AUD = "SELECT card, recency_days, frequency, monetary, rfm_code, abc_class FROM " + _SEG
AUDIENCE_RETAIN_SQL = _AUD + " WHERE abc_class = 'A' AND r_score >= 3"
AUDIENCE_WINBACK_SQL = _AUD + " WHERE abc_class IN ('A', 'B') AND r_score <= 2"
AUDIENCE_GROW_SQL = _AUD + " WHERE abc_class IN ('B', 'C') AND r_score >= 3"
AUDIENCE_CONVERT_SQL = _AUD + " WHERE abc_class = 'C' AND frequency = 1"
ASSIGN_CAMPAIGNS_SQL = f"SELECT card, r_score, frequency, abc_class, {CAMPAIGN_SQL_EXPR} AS campaign FROM {_SEG}"
SELECT_SUBGROUP_SQL = (
    "SELECT card, recency_days, frequency, monetary, r_score, f_score, m_score, rfm_code, abc_class FROM "
    + _SEG
    + " WHERE r_score BETWEEN 3 AND 5 AND f_score BETWEEN 3 AND 5 AND m_score BETWEEN 1 AND 2"
)
CAMPAIGN_MAILING_SQL = f"""
SELECT s.card, s.campaign, o.offer, s.rfm_code, s.abc_class
FROM (SELECT *, {CAMPAIGN_SQL_EXPR} AS campaign FROM {_SEG}) s
JOIN offers o ON o.campaign = s.campaign
"""
