"""Runnable jobs over a folder of loyalty tables.

Each job takes a Spark session and the folder holding ``receipts``,
``cards``, ``sms_log``, ``shops`` and ``offers`` as Parquet
(``<folder>/<table>.parquet``), reads what it needs with the fixed schemas,
and returns its result as a DataFrame. Jobs whose purpose is a stored table
or a set of files also write it, under a fresh folder below
``spark.checkpoint.dir``, and return what was written read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from cardwise.operators import (
    approx,
    baskets,
    campaigns,
    cards,
    forecasts,
    lines,
    metrics,
    models,
    paths,
    quality,
    registry,
    reports,
    scoring,
    shops,
    sms,
    snapshots,
    targeting,
    trends,
    value,
)
from cardwise.plans import ingest, mailing
from cardwise.plans import registry as registry_plan
from cardwise.session import run_folder
from cardwise.sources.readers import read_receipts, read_table, table_path
from cardwise.sources.sinks import write_table


def _receipts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipts")


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a fresh run folder and read it back."""
    out = run_folder(df.sparkSession, name)
    write_table(df, out)
    return df.sparkSession.read.schema(df.schema).parquet(out)


def _segments(spark: SparkSession, folder: str) -> DataFrame:
    """Segment every valid card once and store the table.

    Reports need different columns of it, often more than once. From the
    stored table they never score or read the receipts again.
    """
    return _stored(scoring.segment_customers(_receipts(spark, folder)), "segments")


def _customers(spark: SparkSession, folder: str) -> DataFrame:
    """Totals per valid card, stored for jobs that both rank and return them."""
    return _stored(metrics.aggregate_customers(_receipts(spark, folder)), "customers")


# --- card validation -------------------------------------------------------

def classify_cards(spark: SparkSession, folder: str) -> DataFrame:
    return cards.classify_cards(_receipts(spark, folder))


def filter_valid_cards(spark: SparkSession, folder: str) -> DataFrame:
    return cards.filter_valid_cards(_receipts(spark, folder))


def card_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cards.card_status_counts(_receipts(spark, folder))


# --- customer metrics ------------------------------------------------------

def aggregate_customers(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.aggregate_customers(_receipts(spark, folder))


def recency(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.recency(_receipts(spark, folder))


def frequency(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.frequency(_receipts(spark, folder))


def monetary(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monetary(_receipts(spark, folder))


def customer_base_size(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.customer_base_size(_receipts(spark, folder))


# --- scoring ---------------------------------------------------------------

def segment_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Segment every valid card and write the segments table (one row per card)."""
    return _segments(spark, folder)


def score_cutpoints(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_cutpoints(_receipts(spark, folder))


def rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.rfm_scores(_receipts(spark, folder))


def rfm_tiers(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.customer_tiers(_customers(spark, folder))


# --- audiences and campaigns -----------------------------------------------

def select_subgroup(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.select_subgroup(_segments(spark, folder))


def audience_retain(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.audience_retain(_segments(spark, folder))


def audience_winback(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.audience_winback(_segments(spark, folder))


def audience_grow(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.audience_grow(_segments(spark, folder))


def audience_convert(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.audience_convert(_segments(spark, folder))


def assign_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    return campaigns.assign_campaigns(_segments(spark, folder))


# --- reports ---------------------------------------------------------------

def rfm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rfm_summary(_segments(spark, folder))


def abc_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.abc_summary(_segments(spark, folder))


def campaign_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reports.campaign_summary(campaigns.with_campaign(_segments(spark, folder)))


def abc_classes(spark: SparkSession, folder: str) -> DataFrame:
    """ABC class per valid card by Monetary alone."""
    return scoring.abc_classes(metrics.aggregate_customers(_receipts(spark, folder))).select("card", "monetary", "abc_class")


def rfm_code(spark: SparkSession, folder: str) -> DataFrame:
    return _segments(spark, folder).select("card", "r_score", "f_score", "m_score", "rfm_code")


def mailing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign mailing rows (without writing files)."""
    return campaigns.campaign_mailing(_segments(spark, folder), _offers(spark, folder))


def rf_grid(spark: SparkSession, folder: str) -> DataFrame:
    return reports.rf_grid(_segments(spark, folder))


# --- shops -----------------------------------------------------------------

def _shops(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "shops")


def home_shop(spark: SparkSession, folder: str) -> DataFrame:
    return shops.home_shop(_receipts(spark, folder), _shops(spark, folder))


def rfm_by_home_shop(spark: SparkSession, folder: str) -> DataFrame:
    r = _receipts(spark, folder)
    return shops.rfm_by_home_shop(_segments(spark, folder), shops.home_shop(r, _shops(spark, folder)))


def city_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = _receipts(spark, folder)
    return shops.city_summary(r, _shops(spark, folder), _segments(spark, folder))


def unknown_shop_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return shops.unknown_shop_receipts(_receipts(spark, folder), _shops(spark, folder))


def offline_share_by_shop(spark: SparkSession, folder: str) -> DataFrame:
    return shops.offline_share_by_shop(_receipts(spark, folder), _shops(spark, folder))


def discount_depth(spark: SparkSession, folder: str) -> DataFrame:
    return shops.discount_depth(_receipts(spark, folder), _shops(spark, folder))


# --- data quality ----------------------------------------------------------

def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Load the receipts, count failing rows per check and write the counts beside the loaded table."""
    root = run_folder(spark, "ingest")
    receipts = _receipts(spark, folder)
    ingest.ingest_receipts(spark, receipts, f"{root}/clean", f"{root}/quarantine")
    return ingest.report_load(quality.data_quality_report(receipts, _shops(spark, folder)), root, os.path.basename(root))


def duplicate_receipts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_receipts(_receipts(spark, folder))


def dedup_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the receipts without exact re-uploads and return the written table."""
    out = run_folder(spark, "receipts-dedup")
    write_table(quality.dedup_receipts(_receipts(spark, folder)), out)
    return read_receipts(spark, out)


def reused_doc_ids(spark: SparkSession, folder: str) -> DataFrame:
    return quality.reused_doc_ids(_receipts(spark, folder))


def shared_card_detection(spark: SparkSession, folder: str) -> DataFrame:
    return quality.shared_card_detection(_receipts(spark, folder))


# --- trends ----------------------------------------------------------------

def seasonal_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return trends.seasonal_revenue(_receipts(spark, folder))


def weekday_hour_load(spark: SparkSession, folder: str) -> DataFrame:
    return trends.weekday_hour_load(_receipts(spark, folder))


def customer_monthly_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Write the per-card monthly spend table partitioned by month and return it."""
    out = run_folder(spark, "customer-monthly-spend")
    spend = trends.customer_monthly_spend(_receipts(spark, folder))
    write_table(spend.hint("rebalance", "month"), out, partition_by="month")
    return spark.read.schema(spend.schema).parquet(out).select("card", "month", "receipts", "spend", "last_purchase")


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return trends.cohort_retention(_receipts(spark, folder))


def interpurchase_interval(spark: SparkSession, folder: str) -> DataFrame:
    return trends.interpurchase_interval(_receipts(spark, folder))


def second_purchase_conversion(spark: SparkSession, folder: str) -> DataFrame:
    return trends.second_purchase_conversion(_receipts(spark, folder))


def second_purchase_timing(spark: SparkSession, folder: str) -> DataFrame:
    return trends.second_purchase_timing(_receipts(spark, folder), _customers(spark, folder))


def bonus_liability_monthly(spark: SparkSession, folder: str) -> DataFrame:
    return trends.bonus_liability_monthly(_receipts(spark, folder))


# --- customer value --------------------------------------------------------

def top_customers(spark: SparkSession, folder: str) -> DataFrame:
    return value.top_customers(_customers(spark, folder), k=100)


def abc_by_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return value.abc_by_revenue_share(_customers(spark, folder))


def bonus_balance(spark: SparkSession, folder: str) -> DataFrame:
    return value.bonus_balance(_receipts(spark, folder))


def bonus_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    r = _receipts(spark, folder)
    return value.bonus_by_segment(_segments(spark, folder), value.bonus_balance(r))


def refund_summary(spark: SparkSession, folder: str) -> DataFrame:
    r = _receipts(spark, folder)
    return value.refund_summary(r, _segments(spark, folder))


# --- snapshots -------------------------------------------------------------

def segment_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.segment_as_of(_receipts(spark, folder), snapshots.DEFAULT_AS_OF)


def segment_migration(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.segment_migration(_receipts(spark, folder))


def monthly_segment_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.monthly_segment_snapshots(_receipts(spark, folder))


def rfm_code_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.rfm_code_transitions(_receipts(spark, folder))


def grow_receipt_trend(spark: SparkSession, folder: str) -> DataFrame:
    return snapshots.grow_receipt_trend(_receipts(spark, folder))


def customer_segment_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the periods in which customers held a class and campaign and return them."""
    return _stored(snapshots.customer_segment_history(_receipts(spark, folder)), "segment-history")


# --- receipt lines ---------------------------------------------------------

def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "receipt_lines")


def segment_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    return lines.segment_category_profile(_lines(spark, folder), _receipts(spark, folder), _segments(spark, folder))


def cross_sell_offers(spark: SparkSession, folder: str) -> DataFrame:
    audience = campaigns.audience_grow(_segments(spark, folder))
    return baskets.cross_sell_offers(_lines(spark, folder), _receipts(spark, folder), audience)


def next_category_paths(spark: SparkSession, folder: str) -> DataFrame:
    return paths.next_category_paths(_lines(spark, folder), _receipts(spark, folder))


def receipt_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Compare lines with receipts, write matched lines to a clean table and all others to quarantine."""
    root = run_folder(spark, "receipt-lines")
    found = _lines(spark, folder)
    documents = _stored(lines.receipt_line_reconciliation(found, _receipts(spark, folder)), "reconciliation")
    ingest.write_checked_lines(lines.split_lines(found, documents), f"{root}/clean", f"{root}/quarantine")
    return documents


def refill_reminders(spark: SparkSession, folder: str) -> DataFrame:
    """Write the list of products due for a refill, for the SMS gateway, and read it back."""
    reminders = lines.refill_reminders(
        _lines(spark, folder), _receipts(spark, folder), metrics.aggregate_customers(_receipts(spark, folder)), registry.current_cards(_cards(spark, folder))
    )
    target = run_folder(spark, "refill-reminders")
    mailing.write_reminders(reminders, target)
    return mailing.read_reminders(spark, target)


# --- card registry ---------------------------------------------------------

def _cards(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cards")


def card_registry_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the registry export into a card dimension stored for this run and return its current rows."""
    dim = run_folder(spark, "card-dimension")
    return registry_plan.merge_card_dimension(spark, _cards(spark, folder), dim)


def reachable_audience(spark: SparkSession, folder: str) -> DataFrame:
    return registry.reachable_audience(_segments(spark, folder), registry.current_cards(_cards(spark, folder)))


def registered_never_bought(spark: SparkSession, folder: str) -> DataFrame:
    return registry.registered_never_bought(
        registry.current_cards(_cards(spark, folder)), metrics.aggregate_customers(_receipts(spark, folder))
    )


def unregistered_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return registry.unregistered_buyers(_segments(spark, folder), _cards(spark, folder))


def segment_birth_decade(spark: SparkSession, folder: str) -> DataFrame:
    return registry.segment_birth_decade(_segments(spark, folder), registry.current_cards(_cards(spark, folder)))


# --- SMS mailings ----------------------------------------------------------

def _sms(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sms_log")


def sms_delivery_by_wave(spark: SparkSession, folder: str) -> DataFrame:
    return sms.sms_delivery_by_wave(_sms(spark, folder))


def card_contact_history(spark: SparkSession, folder: str) -> DataFrame:
    return sms.card_contact_history(_sms(spark, folder))


def sms_wave_response(spark: SparkSession, folder: str) -> DataFrame:
    return sms.sms_wave_response(_sms(spark, folder), _receipts(spark, folder))


def wave_response_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    return sms.wave_response_by_segment(_sms(spark, folder), _receipts(spark, folder))


def targeted_mailing_cost(spark: SparkSession, folder: str) -> DataFrame:
    assigned = campaigns.with_campaign(_segments(spark, folder))
    return sms.targeted_mailing_cost(assigned, registry.current_cards(_cards(spark, folder)), _sms(spark, folder))


def sms_consent_violations(spark: SparkSession, folder: str) -> DataFrame:
    return sms.sms_consent_violations(_sms(spark, folder), _cards(spark, folder))


# --- targeted mailings -----------------------------------------------------

def _mailing_tests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mailing_tests")


def campaign_uplift(spark: SparkSession, folder: str) -> DataFrame:
    return targeting.campaign_uplift(_mailing_tests(spark, folder), _receipts(spark, folder))


def mailing_budget_plan(spark: SparkSession, folder: str) -> DataFrame:
    worth = _stored(targeting.code_worth(_sms(spark, folder), _receipts(spark, folder)), "code-worth")
    return targeting.mailing_budget_plan(_segments(spark, folder), registry.current_cards(_cards(spark, folder)), worth)


def tested_offer_mailing(spark: SparkSession, folder: str) -> DataFrame:
    """Write one list per campaign whose tested offer pays, and return the rows with their gain."""
    offers = _stored(targeting.paying_offers(campaign_uplift(spark, folder), _sms(spark, folder)), "paying-offers")
    assigned = campaigns.with_campaign(_segments(spark, folder))
    rows = _stored(targeting.tested_offer_mailing(assigned, registry.current_cards(_cards(spark, folder)), offers), "tested-offers")
    mailing.write_gateway_lists(rows, run_folder(spark, "gateway-lists"))
    return rows


def next_test_mailing(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the next test mailing; write the SMS lists of those texted and store the whole plan."""
    target = run_folder(spark, "test-mailing")
    return mailing.store_test_mailing(targeting.next_test_mailing(consented_mailing_list(spark, folder)), target)


# --- jobs that write files -------------------------------------------------

def _offers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "offers")


def campaign_mailing(spark: SparkSession, folder: str) -> DataFrame:
    """Write one mailing list per campaign and return the rows written."""
    target = run_folder(spark, "mailing-lists")
    return mailing.run_campaign_mailing(_segments(spark, folder), _offers(spark, folder), target)


def export_mailing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mailing lists as CSV folders per campaign and read them back with the declared schema."""
    target = run_folder(spark, "mailing-export")
    rows = campaigns.campaign_mailing(_segments(spark, folder), _offers(spark, folder))
    mailing.write_mailing_lists(rows, target)
    return mailing.read_mailing_lists(spark, target)


def segmentation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three spreadsheet summaries and return the stacked report."""
    target = run_folder(spark, "segmentation-report")
    return mailing.write_report(_segments(spark, folder), target)


def home_shop_mailing_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Mailing rows with home pharmacy, written one folder per (home shop, campaign) and read back."""
    r = _receipts(spark, folder)
    rows = mailing.home_shop_mailing(
        campaigns.campaign_mailing(_segments(spark, folder), _offers(spark, folder)),
        shops.home_shop(r, _shops(spark, folder)),
    )
    target = run_folder(spark, "home-shop-lists")
    mailing.write_home_shop_lists(rows, target)
    return mailing.read_home_shop_lists(spark, target)


def consented_mailing_list(spark: SparkSession, folder: str) -> DataFrame:
    """Mailing rows the chain may text, written one list per campaign for the SMS gateway and read back."""
    rows = registry.consented_mailing_list(
        campaigns.campaign_mailing(_segments(spark, folder), _offers(spark, folder)),
        registry.current_cards(_cards(spark, folder)),
    )
    target = run_folder(spark, "gateway-lists")
    mailing.write_gateway_lists(rows, target)
    return mailing.read_gateway_lists(spark, target)


def ingest_receipts(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the receipts table: clean rows by day, undated rows to quarantine."""
    root = run_folder(spark, "ingest")
    return ingest.ingest_from_source(spark, table_path(folder, "receipts"), f"{root}/clean", f"{root}/quarantine")


def read_receipts_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Read the receipts extract into the fixed eight-column schema."""
    return read_receipts(spark, table_path(folder, "receipts"), format="parquet")


# --- approximate -----------------------------------------------------------

def approx_customer_count(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_customer_count(_receipts(spark, folder), _shops(spark, folder))


def approx_monetary_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_monetary_percentiles(metrics.aggregate_customers(_receipts(spark, folder)))


def approx_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_rfm_scores(metrics.with_recency(_customers(spark, folder)))


# --- models ----------------------------------------------------------------

def kmeans_rfm_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return models.kmeans_rfm_clusters(_segments(spark, folder))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    return models.churn_propensity(_receipts(spark, folder))


def sms_response_model(spark: SparkSession, folder: str) -> DataFrame:
    return models.sms_response_model(_sms(spark, folder), _receipts(spark, folder))


def customer_value_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.customer_value_forecast(_receipts(spark, folder))


def seasonal_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return forecasts.seasonal_revenue_forecast(_receipts(spark, folder), _shops(spark, folder))


def next_purchase_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return models.next_purchases(_stored(trends.purchase_gaps(_receipts(spark, folder)), "purchase-gaps"))
