"""Fixed schemas of the loyalty tables.

Every reader applies these explicitly; nothing is inferred. Card numbers, shop
names and document numbers stay text so that leading zeros, padding and
Unicode survive, timestamps carry no time zone, and money is exact decimal.
"""

from __future__ import annotations

from pyspark.sql import types as T

RECEIPTS_SCHEMA = T.StructType(
    [
        T.StructField("datetime", T.TimestampNTZType(), True),
        T.StructField("shop", T.StringType(), True),
        T.StructField("card", T.StringType(), True),
        T.StructField("bonus_earned", T.DecimalType(18, 2), True),
        T.StructField("bonus_spent", T.DecimalType(18, 2), True),
        T.StructField("summ", T.DecimalType(18, 2), True),
        T.StructField("summ_with_disc", T.DecimalType(18, 2), True),
        T.StructField("doc_id", T.StringType(), True),
    ]
)

RECEIPT_COLUMNS = [f.name for f in RECEIPTS_SCHEMA.fields]

CARDS_SCHEMA = T.StructType(
    [
        T.StructField("card", T.StringType(), True),
        T.StructField("issued_on", T.DateType(), True),
        T.StructField("issue_shop", T.StringType(), True),
        T.StructField("phone_hash", T.StringType(), True),
        T.StructField("sms_consent", T.BooleanType(), True),
        T.StructField("birth_year", T.ShortType(), True),
        T.StructField("updated_at", T.TimestampNTZType(), True),
    ]
)

SMS_LOG_SCHEMA = T.StructType(
    [
        T.StructField("send_id", T.LongType(), True),
        T.StructField("card", T.StringType(), True),
        T.StructField("sent_at", T.TimestampNTZType(), True),
        T.StructField("wave", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("price", T.DecimalType(8, 2), True),
    ]
)

RECEIPT_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("doc_id", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("category", T.StringType(), True),
        T.StructField("quantity", T.IntegerType(), True),
        T.StructField("amount", T.DecimalType(18, 2), True),
    ]
)

MAILING_TESTS_SCHEMA = T.StructType(
    [
        T.StructField("mailing", T.StringType(), True),
        T.StructField("card", T.StringType(), True),
        T.StructField("campaign", T.StringType(), True),
        T.StructField("offer", T.StringType(), True),
        T.StructField("starts_at", T.TimestampNTZType(), True),
        T.StructField("held_out", T.BooleanType(), True),
    ]
)

SHOPS_SCHEMA = T.StructType(
    [
        T.StructField("shop", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("format", T.StringType(), True),
        T.StructField("opened_on", T.DateType(), True),
        T.StructField("open_24h", T.BooleanType(), True),
    ]
)

OFFERS_SCHEMA = T.StructType(
    [
        T.StructField("campaign", T.StringType(), True),
        T.StructField("offer", T.StringType(), True),
    ]
)

TABLE_SCHEMAS = {
    "receipts": RECEIPTS_SCHEMA,
    "cards": CARDS_SCHEMA,
    "sms_log": SMS_LOG_SCHEMA,
    "receipt_lines": RECEIPT_LINES_SCHEMA,
    "mailing_tests": MAILING_TESTS_SCHEMA,
    "shops": SHOPS_SCHEMA,
    "offers": OFFERS_SCHEMA,
}

# Per-customer metric types: Spark's sum of decimal(18,2) widens to (28,2).
MONEY = T.DecimalType(28, 2)
WIDE_MONEY = T.DecimalType(38, 2)
