"""Whom to text, and with which offer: decisions from what past mailings brought.

Test mailings hold out a random part of the chosen customers. Comparing them
with those who were texted shows what a message adds, beyond what customers
would have bought anyway. Where no test was run, past mass mailings show how
much customers with the same RFM code spent after a message.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.dates import calendar_date
from cardwise.operators.campaigns import CAMPAIGN_SQL_EXPR
from cardwise.operators.common import share, with_constants
from cardwise.operators.ranking import numbered
from cardwise.operators.registry import CARD_REGISTRY_MERGE_SQL, reachable_flag
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.operators.sms import _MSG, _RESP, average_price, first_delivery, messages, wave_responses
from cardwise.operators.snapshots import segment_snapshots
from cardwise.schema import WIDE_MONEY

# Purchases count for four weeks after a test mailing.
TEST_HOURS = 672
# One customer in so many is held out of a test mailing.
HELD_OUT_PART = 5


def tested_customers(mailing_tests: DataFrame) -> DataFrame:
    """One row per mailing and customer; who has several different rows in a mailing is left out of it."""
    rest = ["campaign", "offer", "starts_at", "held_out"]
    per_card = mailing_tests.select("mailing", "card", *rest).distinct().groupBy("mailing", "card").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.struct(*rest)).alias("_row")
    )
    return per_card.filter("_rows = 1").select("mailing", "card", "_row.*")


def campaign_uplift(mailing_tests: DataFrame, receipts: DataFrame, hours: int = TEST_HOURS) -> DataFrame:
    """Purchases of texted against held-out customers per mailing, campaign and offer.

    ``rate_uplift`` is the difference of the shares who bought, with its
    standard error; ``revenue_uplift`` that of the revenue per customer.
    All three are null where one of the two groups is empty.
    """
    tested = tested_customers(mailing_tests).withColumnsRenamed({"mailing": "wave", "starts_at": "t"})
    outcome = wave_responses(tested, receipts, hours)
    groups = {"mailed": ~F.col("held_out"), "held_out": F.col("held_out")}
    counted = outcome.groupBy(F.col("wave").alias("mailing"), "campaign", "offer").agg(
        *[F.count_if(chosen).alias(name) for name, chosen in groups.items()],
        *[F.count_if(chosen & F.col("responded")).alias(f"{name}_buyers") for name, chosen in groups.items()],
        *[F.coalesce(F.sum(F.when(chosen, F.col("revenue"))), F.lit(0)).cast(WIDE_MONEY).alias(f"{name}_revenue") for name, chosen in groups.items()],
    )

    def per_card(name: str, what: str) -> Column:
        return share(F.col(f"{name}_{what}"), F.col(name))

    def variance(name: str) -> Column:
        rate = per_card(name, "buyers")
        return F.try_divide(rate * (1 - rate), F.col(name))

    return counted.select(
        "*",
        (per_card("mailed", "buyers") - per_card("held_out", "buyers")).alias("rate_uplift"),
        F.sqrt(variance("mailed") + variance("held_out")).alias("rate_error"),
        (per_card("mailed", "revenue") - per_card("held_out", "revenue")).alias("revenue_uplift"),
    )


def paying_offers(uplift: DataFrame, sms_log: DataFrame) -> DataFrame:
    """The offer of each campaign that earned most per message in all its tests, if it earned more than a message costs."""
    tested = uplift.filter("revenue_uplift IS NOT NULL").groupBy("campaign", "offer").agg(
        share(F.sum(F.col("revenue_uplift") * F.col("mailed")), F.sum("mailed")).alias("gain")
    )
    pays = with_constants(tested, average_price(sms_log)).filter(F.col("gain") > F.coalesce("avg_price", F.lit(0.0)))
    # The greatest gain first, then the smallest offer text.
    return pays.groupBy("campaign").agg(F.min(F.struct((-F.col("gain")).alias("loss"), "offer")).alias("_best")).select(
        "campaign", "_best.offer", (-F.col("_best.loss")).alias("gain")
    )


def tested_offer_mailing(assigned: DataFrame, current: DataFrame, offers: DataFrame) -> DataFrame:
    """Reachable customers whose campaign has a paying offer, with that offer and the phone to send it to."""
    reachable = current.filter(reachable_flag()).select("card", "phone_hash")
    return assigned.select("card", "campaign").join(reachable, "card").join(offers, "campaign").select("card", "campaign", "offer", "phone_hash", "gain")


def next_test_mailing(mailing_rows: DataFrame, mailing: str = "test-2025-01", starts_at: str = "2025-01-17 11:00:00") -> DataFrame:
    """Plan a test mailing: in each campaign of ``mailing_rows``, exactly a fifth (rounded down) is held out.

    Adds ``mailing``, ``starts_at`` and ``held_out``.

    The order in which customers are held out comes from a hash of mailing and
    card: the same on every run, independent of everything known about them,
    and different for every mailing.
    """
    drawn = mailing_rows.withColumn("_draw", F.xxhash64(F.lit(mailing), "card"))
    placed = numbered(drawn, [F.col("_draw"), F.col("card")], by=["campaign"])
    sizes = placed.groupBy("campaign").agg(F.max("number").alias("_customers"))
    held_out = F.col("number") <= F.floor(F.col("_customers") / HELD_OUT_PART)
    return placed.join(sizes, "campaign").select(
        *mailing_rows.columns, F.lit(mailing).alias("mailing"), F.lit(starts_at).cast("timestamp_ntz").alias("starts_at"), held_out.alias("held_out")
    )


def code_worth(sms_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Revenue within seven days per delivered message, by the RFM code held the day before the wave."""
    msgs = messages(sms_log)
    starts = msgs.groupBy("wave").agg(F.date_sub(calendar_date(F.min("sent_at")), 1).alias("as_of"))
    codes = segment_snapshots(receipts, starts.select("as_of")).select("as_of", "card", "rfm_code")
    responses = wave_responses(first_delivery(msgs), receipts).join(starts, "wave")
    return responses.join(codes, ["as_of", "card"]).groupBy("rfm_code").agg(
        share(F.coalesce(F.sum("revenue"), F.lit(0)), F.count(F.lit(1))).alias("expected_revenue")
    )


def mailing_budget_plan(segments: DataFrame, current: DataFrame, worth: DataFrame, part: int = 4) -> DataFrame:
    """Whom to text when the budget covers one in ``part`` of all reachable customers.

    Customers whose code brought most come first, then those who spend most,
    then the smaller card number. Codes that brought nothing get no message.
    """
    reachable = segments.select("card", "rfm_code", "monetary").join(current.filter(reachable_flag()).select("card"), "card", "left_semi")
    messages_paid = reachable.agg(F.floor(F.count(F.lit(1)) / part).alias("_messages"))
    wanted = reachable.join(worth.filter("expected_revenue > 0"), "rfm_code")
    placed = numbered(wanted, [F.col("expected_revenue").desc(), F.col("monetary").desc(), F.col("card")])
    chosen = with_constants(placed, messages_paid).filter(F.col("number") <= F.col("_messages"))
    return chosen.select("card", "rfm_code", "monetary", "expected_revenue")


# Reference SQL (DuckDB dialect) of the queries in this module.
CAMPAIGN_UPLIFT_SQL = f"""
WITH t AS (SELECT mailing, card, any_value(campaign) AS campaign, any_value(offer) AS offer, any_value(starts_at) AS t, any_value(held_out) AS held
           FROM (SELECT DISTINCT * FROM mailing_tests) GROUP BY 1, 2 HAVING count(*) = 1),
v AS (SELECT trim(card, ' ') AS card, datetime, summ_with_disc FROM receipts
      WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')),
x AS (SELECT t.mailing, t.campaign, t.offer, t.card, t.held, count(v.datetime) > 0 AS bought, sum(summ_with_disc) AS revenue
      FROM t LEFT JOIN v ON v.card = t.card AND v.datetime > t.t AND v.datetime <= t.t + INTERVAL {TEST_HOURS} HOURS GROUP BY ALL),
g AS (SELECT mailing, campaign, offer, count(*) FILTER (WHERE NOT held) AS mailed, count(*) FILTER (WHERE held) AS held_out,
             count(*) FILTER (WHERE NOT held AND bought) AS mailed_buyers, count(*) FILTER (WHERE held AND bought) AS held_out_buyers,
             coalesce(sum(revenue) FILTER (WHERE NOT held), 0) AS mailed_revenue, coalesce(sum(revenue) FILTER (WHERE held), 0) AS held_out_revenue
      FROM x GROUP BY ALL),
p AS (SELECT *, mailed_buyers / nullif(mailed, 0) AS a, held_out_buyers / nullif(held_out, 0) AS b FROM g)
SELECT * EXCLUDE (a, b), a - b AS rate_uplift, sqrt(a * (1 - a) / nullif(mailed, 0) + b * (1 - b) / nullif(held_out, 0)) AS rate_error,
       CAST(mailed_revenue AS DOUBLE) / nullif(mailed, 0) - CAST(held_out_revenue AS DOUBLE) / nullif(held_out, 0) AS revenue_uplift
FROM p
"""
TESTED_OFFER_MAILING_SQL = f"""
WITH o AS (SELECT campaign, offer, sum(revenue_uplift * mailed) / sum(mailed) AS gain
           FROM ({CAMPAIGN_UPLIFT_SQL}) WHERE revenue_uplift IS NOT NULL GROUP BY 1, 2),
b AS (SELECT DISTINCT ON (campaign) * FROM o
      WHERE gain > coalesce((SELECT CAST(sum(price) AS DOUBLE) / count(*) FROM {_MSG}), 0) ORDER BY campaign, gain DESC, offer),
c AS (SELECT * FROM ({CARD_REGISTRY_MERGE_SQL}) WHERE phone_hash IS NOT NULL AND sms_consent)
SELECT s.card, campaign, offer, phone_hash, gain
FROM (SELECT card, {CAMPAIGN_SQL_EXPR} AS campaign FROM ({SEGMENT_CUSTOMERS_SQL})) s JOIN c USING (card) JOIN b USING (campaign)
"""
MAILING_BUDGET_PLAN_SQL = f"""
WITH {_RESP},
st AS (SELECT wave, CAST(min(sent_at) AS DATE) - 1 AS as_of FROM m GROUP BY wave),
c AS (SELECT st.wave, v.card, max(CAST(v.datetime AS DATE)) AS last, count(*) AS f, coalesce(sum(v.summ_with_disc), 0) AS mo
      FROM st JOIN v ON CAST(v.datetime AS DATE) <= st.as_of GROUP BY 1, 2),
k AS (SELECT wave, card, concat(1 + 5 * (rank() OVER (PARTITION BY wave ORDER BY last) - 1) // count(*) OVER w,
             1 + 5 * (rank() OVER (PARTITION BY wave ORDER BY f) - 1) // count(*) OVER w,
             1 + 5 * (rank() OVER (PARTITION BY wave ORDER BY mo) - 1) // count(*) OVER w) AS rfm_code
      FROM c WINDOW w AS (PARTITION BY wave)),
worth AS (SELECT rfm_code, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(*) AS expected_revenue FROM x JOIN k USING (wave, card) GROUP BY 1),
reach AS (SELECT card, rfm_code, monetary FROM ({SEGMENT_CUSTOMERS_SQL})
          WHERE card IN (SELECT card FROM ({CARD_REGISTRY_MERGE_SQL}) WHERE phone_hash IS NOT NULL AND sms_consent))
SELECT card, rfm_code, monetary, expected_revenue FROM reach JOIN worth USING (rfm_code) WHERE expected_revenue > 0
ORDER BY expected_revenue DESC, monetary DESC, card LIMIT (SELECT count(*) // 4 FROM reach)
"""
