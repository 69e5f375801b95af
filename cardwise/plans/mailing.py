"""Mailing-list and report files for the SMS mailer and the analysts.

Lists are written as UTF-8 CSV with a header, one folder per campaign
(``campaign=retain/``...), replacing the target folder as a whole on each
run. Reading them back with the declared schema gives the same rows: card
numbers stay text with their leading zeros, and offers keep Cyrillic, ``%``,
``₽``, commas and quotes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cardwise.operators import campaigns, reports
from cardwise.operators.campaigns import CAMPAIGN_MAILING_SQL
from cardwise.operators.shops import HOME_SHOP_SQL
from cardwise.sources.readers import CSV_NULL_MARKER
from cardwise.schema import MAILING_TESTS_SCHEMA
from cardwise.sources.sinks import export_table, write_table

MAILING_SCHEMA = T.StructType(
    [
        T.StructField("card", T.StringType(), True),
        T.StructField("offer", T.StringType(), True),
        T.StructField("rfm_code", T.StringType(), True),
        T.StructField("abc_class", T.StringType(), True),
        T.StructField("campaign", T.StringType(), True),
    ]
)
MAILING_COLUMNS = ["card", "campaign", "offer", "rfm_code", "abc_class"]

# File columns first, then the folder columns, as Spark lays out a
# partitioned CSV read.
HOME_SHOP_LIST_SCHEMA = T.StructType(
    [
        T.StructField("card", T.StringType(), True),
        T.StructField("offer", T.StringType(), True),
        T.StructField("home_shop", T.StringType(), True),
        T.StructField("campaign", T.StringType(), True),
    ]
)
HOME_SHOP_LIST_COLUMNS = ["card", "campaign", "offer", "home_shop"]
GATEWAY_LIST_SCHEMA = T.StructType(
    [
        T.StructField("card", T.StringType(), True),
        T.StructField("offer", T.StringType(), True),
        T.StructField("phone_hash", T.StringType(), True),
        T.StructField("campaign", T.StringType(), True),
    ]
)
GATEWAY_LIST_COLUMNS = ["card", "campaign", "offer", "phone_hash"]
REMINDER_SCHEMA = T.StructType(
    [
        T.StructField("card", T.StringType(), True),
        T.StructField("product", T.StringType(), True),
        T.StructField("purchase_days", T.LongType(), True),
        T.StructField("gap_days", T.DoubleType(), True),
        T.StructField("last_bought", T.DateType(), True),
        T.StructField("due_on", T.DateType(), True),
    ]
)


def write_mailing_lists(mailing: DataFrame, target: str) -> None:
    """Write mailing rows as header CSV, one folder per campaign, replacing ``target``."""
    export_table(mailing.select(*MAILING_COLUMNS), target, format="csv", partition_by="campaign")


def read_lists(spark: SparkSession, target: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Read header CSV lists written below ``target``.

    ``schema`` declares the file columns and the folder (partition) columns,
    so card numbers stay text and folder values such as shop names are not
    guessed as numbers or dates.
    """
    df = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("encoding", "UTF-8")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", CSV_NULL_MARKER)
        .csv(target)
    )
    return df.select(*columns)


def read_mailing_lists(spark: SparkSession, target: str) -> DataFrame:
    """Read lists written by :func:`write_mailing_lists`; ``campaign`` comes from the folder name."""
    return read_lists(spark, target, MAILING_SCHEMA, MAILING_COLUMNS)


def run_campaign_mailing(segments: DataFrame, offers: DataFrame, target: str) -> DataFrame:
    """Assign campaigns, attach offers (failing on a repeated campaign) and write one list per campaign.

    Returns the mailing rows as written.
    """
    mailing = campaigns.campaign_mailing(segments, offers)
    write_mailing_lists(mailing, target)
    return read_mailing_lists(mailing.sparkSession, target)


def write_report(segments: DataFrame, target: str) -> DataFrame:
    """Write the RFM, ABC and campaign summaries as three header CSV files.

    The summaries are at most 125, 3 and 5 rows, so each is written as a
    single file (``rfm_summary/``, ``abc_summary/``, ``campaign_summary/``)
    for spreadsheet import. Returns the stacked report.

    Each summary is a separate pass over ``segments``; pass a stored
    segments table (see :func:`cardwise.jobs.segmentation_report`) so the
    receipts are scored once, not once per file.
    """
    assigned = campaigns.with_campaign(segments)
    parts = {
        "rfm_summary": reports.rfm_summary(assigned),
        "abc_summary": reports.abc_summary(assigned),
        "campaign_summary": reports.campaign_summary(assigned),
    }
    for name, df in parts.items():
        export_table(df.coalesce(1), os.path.join(target, name), format="csv")
    return reports.segmentation_report(segments)


def write_home_shop_lists(mailing_with_home: DataFrame, target: str) -> None:
    """Write mailing rows as header CSV, one folder per (home shop, campaign)."""
    export_table(mailing_with_home.select(*HOME_SHOP_LIST_COLUMNS), target, format="csv", partition_by=["home_shop", "campaign"])


def read_home_shop_lists(spark: SparkSession, target: str) -> DataFrame:
    """Read lists written by :func:`write_home_shop_lists`; a card with no home shop reads back as null."""
    return read_lists(spark, target, HOME_SHOP_LIST_SCHEMA, HOME_SHOP_LIST_COLUMNS)


def home_shop_mailing(mailing: DataFrame, homes: DataFrame) -> DataFrame:
    """Mailing rows with the customer's home pharmacy (null when none); no row added or lost."""
    return mailing.join(homes.select("card", "home_shop"), "card", "left").select("card", "campaign", "offer", "home_shop")


def write_gateway_lists(consented: DataFrame, target: str) -> None:
    """Write the consented lists for the SMS gateway, one folder per campaign."""
    export_table(consented.select(*GATEWAY_LIST_COLUMNS), target, format="csv", partition_by="campaign")


def read_gateway_lists(spark: SparkSession, target: str) -> DataFrame:
    """Read lists written by :func:`write_gateway_lists`."""
    return read_lists(spark, target, GATEWAY_LIST_SCHEMA, GATEWAY_LIST_COLUMNS)


def write_reminders(reminders: DataFrame, target: str) -> None:
    """Write refill reminders as header CSV for the SMS gateway."""
    export_table(reminders.select(*REMINDER_SCHEMA.fieldNames()), target, format="csv")


def read_reminders(spark: SparkSession, target: str) -> DataFrame:
    """Read reminders written by :func:`write_reminders`."""
    return read_lists(spark, target, REMINDER_SCHEMA, REMINDER_SCHEMA.fieldNames())


def store_test_mailing(planned: DataFrame, target: str) -> DataFrame:
    """Store the plan of a test mailing, held-out customers included, and write the SMS lists of the others.

    ``planned`` has the gateway's columns and those of a test mailing. The
    lists come from the stored plan, which is returned.
    """
    plan = os.path.join(target, "plan")
    write_table(planned, plan)
    stored = planned.sparkSession.read.schema(planned.schema).parquet(plan)
    write_gateway_lists(stored.filter("NOT held_out"), os.path.join(target, "lists"))
    return stored.select(*MAILING_TESTS_SCHEMA.fieldNames())


__all__ = [
    "MAILING_COLUMNS",
    "read_lists",
    "read_mailing_lists",
    "read_home_shop_lists",
    "read_gateway_lists",
    "run_campaign_mailing",
    "write_mailing_lists",
    "write_report",
    "write_home_shop_lists",
    "home_shop_mailing",
    "write_gateway_lists",
    "write_reminders",
    "read_reminders",
    "store_test_mailing",
]


# Reference SQL (DuckDB dialect) of the queries in this module.

EXPORT_MAILING_FILES_SQL = CAMPAIGN_MAILING_SQL
HOME_SHOP_MAILING_LISTS_SQL = f"""
SELECT m.card, m.campaign, m.offer, h.home_shop
FROM ({CAMPAIGN_MAILING_SQL}) m LEFT JOIN ({HOME_SHOP_SQL}) h ON h.card = m.card
"""
