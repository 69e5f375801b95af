"""Past SMS mailings: delivery, cost, response and consent.

The gateway log repeats some rows on retries; rows sharing ``send_id`` are
one message, kept once by ``dropDuplicates`` on ``send_id``.

Response to a wave is measured against valid receipts within seven days
(168 hours) after a card's first delivered message of the wave. The
delivered (wave, card, t) rows are expanded to the two seven-day periods the
window touches and equi-joined with receipts pre-aggregated per (card,
receipt time); the exact time bounds are then applied. The join key is
(card, period), so a busy card's receipts spread over its periods, and an
equi-join lets adaptive execution split any hot key.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwise.functions.dates import calendar_date
from cardwise.operators.campaigns import CAMPAIGN_SQL_EXPR
from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import share, with_constants
from cardwise.operators.registry import CARD_REGISTRY_MERGE_SQL, reachable_flag
from cardwise.operators.scoring import SEGMENT_CUSTOMERS_SQL
from cardwise.operators.snapshots import segment_snapshots
from cardwise.schema import WIDE_MONEY

RESPONSE_HOURS = 168


def messages(sms_log: DataFrame) -> DataFrame:
    """One row per message (``send_id``)."""
    return sms_log.dropDuplicates(["send_id"])


def sms_delivery_by_wave(sms_log: DataFrame) -> DataFrame:
    """Messages, distinct cards, cost and share of the wave per (wave, status); null status kept."""
    grouped = messages(sms_log).groupBy("wave", "status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("card").alias("cards"),
        F.sum("price").cast("decimal(18,2)").alias("cost"),
    )
    per_wave = Window.partitionBy("wave")
    return grouped.withColumn("share", share(F.col("messages"), F.sum("messages").over(per_wave)))


def card_contact_history(sms_log: DataFrame) -> DataFrame:
    """Per card: messages, delivered, distinct waves, last send time and money spent."""
    return messages(sms_log).groupBy("card").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("status") == "delivered", 1)).alias("delivered"),
        F.count_distinct("wave").alias("waves"),
        F.max("sent_at").alias("last_sent_at"),
        F.sum("price").cast("decimal(18,2)").alias("spent"),
    )


def first_delivery(msgs: DataFrame) -> DataFrame:
    """(wave, card, t): the earliest delivered message of each card in each wave."""
    return msgs.filter(F.col("status") == "delivered").groupBy("wave", "card").agg(F.min("sent_at").alias("t"))


def wave_responses(delivered: DataFrame, receipts: DataFrame, hours: int = RESPONSE_HOURS) -> DataFrame:
    """Per delivered (wave, card): ``responded`` and ``revenue`` of valid receipts in (t, t + hours].

    Other columns of ``delivered`` stay.
    """
    # Periods are as long as the response time in days, so a response falls
    # into the period of its message or the next one.
    days = math.ceil(hours / 24)

    def period(time: str):
        return F.floor(F.unix_date(calendar_date(time)) / days)

    purchases = (
        valid_receipts(receipts)
        .groupBy("card", "datetime")
        .agg(F.count(F.lit(1)).alias("_n"), F.sum("summ_with_disc").alias("_amount"))
        .withColumn("period", period("datetime"))
    )
    end = F.col("t") + F.expr(f"INTERVAL {hours} HOURS")
    windows = delivered.select("wave", "card", "t", F.explode(F.array(period("t"), period("t") + 1)).alias("period"))
    hits = windows.join(purchases, ["card", "period"]).filter((F.col("datetime") > F.col("t")) & (F.col("datetime") <= end))
    per_card = hits.groupBy("wave", "card").agg(F.sum("_n").alias("_hits"), F.sum("_amount").alias("revenue"))
    return delivered.join(per_card, ["wave", "card"], "left").select(
        *delivered.columns, F.coalesce(F.col("_hits") > 0, F.lit(False)).alias("responded"), "revenue"
    )


def sms_wave_response(sms_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per wave: messages, cost, delivered cards, responders, response rate and 7-day revenue."""
    msgs = messages(sms_log)
    waves = msgs.groupBy("wave").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("price").cast("decimal(18,2)").alias("cost")
    )
    resp = wave_responses(first_delivery(msgs), receipts).groupBy("wave").agg(
        F.count(F.lit(1)).alias("delivered_cards"),
        F.count(F.when(F.col("responded"), 1)).alias("responders"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(WIDE_MONEY).alias("revenue_7d"),
    )
    return waves.join(resp, "wave", "left").select(
        "wave", "messages", "cost",
        F.coalesce("delivered_cards", F.lit(0)).cast("bigint").alias("delivered_cards"),
        F.coalesce("responders", F.lit(0)).cast("bigint").alias("responders"),
        F.when(F.col("delivered_cards") > 0, share(F.col("responders"), F.col("delivered_cards"))).alias("response_rate"),
        F.coalesce("revenue_7d", F.lit(0).cast(WIDE_MONEY)).alias("revenue_7d"),
    )


def wave_response_by_segment(sms_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Response per (wave, ABC class held the day before the wave started); ``none`` for non-customers."""
    msgs = messages(sms_log)
    starts = msgs.groupBy("wave").agg(F.date_sub(calendar_date(F.min("sent_at")), 1).alias("as_of"))
    classes = segment_snapshots(receipts, starts.select("as_of")).select("as_of", "card", "abc_class")
    resp = wave_responses(first_delivery(msgs), receipts).join(starts, "wave")
    joined = resp.join(classes, ["as_of", "card"], "left").withColumn("abc_class", F.coalesce("abc_class", F.lit("none")))
    return joined.groupBy("wave", "abc_class").agg(
        F.count(F.lit(1)).alias("delivered_cards"),
        F.count(F.when(F.col("responded"), 1)).alias("responders"),
    ).withColumn("response_rate", share(F.col("responders"), F.col("delivered_cards")))


def average_price(sms_log: DataFrame) -> DataFrame:
    """One row: the mean price of a message, each ``send_id`` counted once."""
    return messages(sms_log).agg(F.try_divide(F.sum("price").cast("double"), F.count(F.lit(1)).cast("double")).alias("avg_price"))


def targeted_mailing_cost(assigned: DataFrame, current: DataFrame, sms_log: DataFrame) -> DataFrame:
    """Per campaign (``none`` included): customers, reachable customers and the cost of texting them."""
    reach = current.filter(reachable_flag()).select("card", F.lit(True).alias("_reachable"))
    joined = assigned.select("card", "campaign").join(reach, "card", "left")
    grouped = joined.groupBy("campaign").agg(
        F.count(F.lit(1)).alias("customers"), F.count("_reachable").alias("reachable")
    )
    # One-row price, a constant for the handful of campaign rows.
    return with_constants(grouped, average_price(sms_log)).select(
        "campaign", "customers", "reachable", (F.col("reachable") * F.col("avg_price")).cast("double").alias("cost")
    )


def sms_consent_violations(sms_log: DataFrame, cards: DataFrame) -> DataFrame:
    """Per wave: messages sent without consent or phone in the registry version in force at send time.

    Each message is joined with its card's versions written up to the send
    time (a card has few versions); the latest of them decides, and a tie
    counts as a violation if any tied version lacks consent or phone.
    """
    msgs = messages(sms_log).select("send_id", "card", "sent_at", "wave")
    versions = cards.select(
        "card",
        "updated_at",
        (~(F.coalesce(F.col("sms_consent"), F.lit(False)) & F.col("phone_hash").isNotNull())).alias("_bad"),
    ).distinct()
    cond = (msgs["card"] == versions["card"]) & (versions["updated_at"] <= msgs["sent_at"])
    joined = msgs.join(versions, cond, "left").select(msgs["send_id"], msgs["card"], "wave", "updated_at", "_bad")
    latest = joined.groupBy("send_id", "card", "wave").agg(F.max(F.struct("updated_at", "_bad")).alias("_v"))
    bad = latest.filter(F.col("_v.updated_at").isNull() | F.col("_v._bad"))
    return bad.groupBy("wave").agg(
        F.count_distinct("send_id").alias("violations"), F.count_distinct("card").alias("cards")
    )


# Reference SQL (DuckDB dialect) of the queries in this module.
_MSG = "(SELECT DISTINCT ON (send_id) * FROM sms_log)"
SMS_DELIVERY_BY_WAVE_SQL = f"""
SELECT wave, status, count(*) AS messages, count(DISTINCT card) AS cards, sum(price) AS cost,
       count(*) / sum(count(*)) OVER (PARTITION BY wave) AS share
FROM {_MSG} GROUP BY wave, status
"""
CARD_CONTACT_HISTORY_SQL = f"""
SELECT card, count(*) AS messages, count(*) FILTER (WHERE status = 'delivered') AS delivered,
       count(DISTINCT wave) AS waves, max(sent_at) AS last_sent_at, sum(price) AS spent
FROM {_MSG} GROUP BY card
"""
_RESP = f"""
m AS {_MSG},
d AS (SELECT wave, card, min(sent_at) AS t FROM m WHERE status = 'delivered' GROUP BY 1, 2),
v AS (SELECT trim(card, ' ') AS card, datetime, summ_with_disc FROM receipts
      WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')),
x AS (SELECT d.wave, d.card, d.t, count(v.datetime) > 0 AS responded, sum(v.summ_with_disc) AS revenue
      FROM d LEFT JOIN v ON v.card = d.card AND v.datetime > d.t AND v.datetime <= d.t + INTERVAL 168 HOURS
      GROUP BY 1, 2, 3)
"""
SMS_WAVE_RESPONSE_SQL = f"""
WITH {_RESP},
w AS (SELECT wave, count(*) AS messages, sum(price) AS cost FROM m GROUP BY wave),
r AS (SELECT wave, count(*) AS delivered_cards, count(*) FILTER (WHERE responded) AS responders,
             coalesce(sum(revenue), 0) AS revenue_7d FROM x GROUP BY wave)
SELECT w.wave, messages, cost, coalesce(delivered_cards, 0) AS delivered_cards, coalesce(responders, 0) AS responders,
       CASE WHEN delivered_cards > 0 THEN responders / delivered_cards END AS response_rate,
       coalesce(revenue_7d, 0) AS revenue_7d
FROM w LEFT JOIN r USING (wave)
"""
TARGETED_MAILING_COST_SQL = f"""
WITH s AS (SELECT card, {CAMPAIGN_SQL_EXPR} AS campaign FROM ({SEGMENT_CUSTOMERS_SQL})),
c AS (SELECT card FROM ({CARD_REGISTRY_MERGE_SQL}) WHERE phone_hash IS NOT NULL AND sms_consent),
p AS (SELECT CAST(sum(price) AS DOUBLE) / count(*) AS avg_price FROM {_MSG})
SELECT campaign, count(*) AS customers, count(c.card) AS reachable, count(c.card) * any_value(p.avg_price) AS cost
FROM s LEFT JOIN c USING (card), p GROUP BY campaign
"""
SMS_CONSENT_VIOLATIONS_SQL = f"""
WITH m AS {_MSG},
v AS (SELECT DISTINCT card, updated_at, NOT (coalesce(sms_consent, false) AND phone_hash IS NOT NULL) AS bad FROM cards),
j AS (SELECT m.send_id, m.card, m.wave, v.updated_at, v.bad,
             max(v.updated_at) OVER (PARTITION BY m.send_id) AS mu
      FROM m LEFT JOIN v ON v.card = m.card AND v.updated_at <= m.sent_at),
f AS (SELECT send_id, card, wave FROM j GROUP BY 1, 2, 3
      HAVING max(mu) IS NULL OR bool_or(updated_at = mu AND bad))
SELECT wave, count(DISTINCT send_id) AS violations, count(DISTINCT card) AS cards FROM f GROUP BY wave
"""


WAVE_RESPONSE_BY_SEGMENT_SQL = f"""
WITH {_RESP},
st AS (SELECT wave, CAST(min(sent_at) AS DATE) - 1 AS as_of FROM m GROUP BY wave),
c AS (SELECT st.wave, v.card, coalesce(sum(v.summ_with_disc), 0) AS mo
      FROM st JOIN v ON CAST(v.datetime AS DATE) <= st.as_of GROUP BY 1, 2),
k AS (SELECT wave, card, CASE WHEN 100 * wm >= 80 * n THEN 'A' WHEN 100 * wm >= 50 * n THEN 'B' ELSE 'C' END AS abc_class
      FROM (SELECT c.*, count(*) OVER (PARTITION BY wave) AS n,
                   rank() OVER (PARTITION BY wave ORDER BY mo) - 1 AS wm FROM c))
SELECT x.wave, coalesce(k.abc_class, 'none') AS abc_class, count(*) AS delivered_cards,
       count(*) FILTER (WHERE responded) AS responders,
       count(*) FILTER (WHERE responded) / count(*) AS response_rate
FROM x LEFT JOIN k ON k.wave = x.wave AND k.card = x.card
GROUP BY 1, 2
"""
