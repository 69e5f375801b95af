"""Shop, quality, trend, value, snapshot, registry and SMS queries against their reference SQL."""

from __future__ import annotations

import pytest

from cardwise import jobs
from cardwise.operators import baskets, lines, quality, registry, shops, sms, snapshots, targeting, trends, value

from table_checks import assert_same_rows, duck

CASES = {
    "home_shop": (jobs.home_shop, shops.HOME_SHOP_SQL),
    "rfm_by_home_shop": (jobs.rfm_by_home_shop, shops.RFM_BY_HOME_SHOP_SQL),
    "city_summary": (jobs.city_summary, shops.CITY_SUMMARY_SQL),
    "unknown_shop_receipts": (jobs.unknown_shop_receipts, shops.UNKNOWN_SHOP_RECEIPTS_SQL),
    "offline_share_by_shop": (jobs.offline_share_by_shop, shops.OFFLINE_SHARE_BY_SHOP_SQL),
    "discount_depth": (jobs.discount_depth, shops.DISCOUNT_DEPTH_SQL),
    "data_quality_report": (jobs.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    "duplicate_receipts": (jobs.duplicate_receipts, quality.DUPLICATE_RECEIPTS_SQL),
    "dedup_receipts": (jobs.dedup_receipts, quality.DEDUP_RECEIPTS_SQL),
    "reused_doc_ids": (jobs.reused_doc_ids, quality.REUSED_DOC_IDS_SQL),
    "shared_card_detection": (jobs.shared_card_detection, quality.SHARED_CARD_DETECTION_SQL),
    "seasonal_revenue": (jobs.seasonal_revenue, trends.SEASONAL_REVENUE_SQL),
    "weekday_hour_load": (jobs.weekday_hour_load, trends.WEEKDAY_HOUR_LOAD_SQL),
    "customer_monthly_spend": (jobs.customer_monthly_spend, trends.CUSTOMER_MONTHLY_SPEND_SQL),
    "cohort_retention": (jobs.cohort_retention, trends.COHORT_RETENTION_SQL),
    "interpurchase_interval": (jobs.interpurchase_interval, trends.INTERPURCHASE_INTERVAL_SQL),
    "second_purchase_conversion": (jobs.second_purchase_conversion, trends.SECOND_PURCHASE_CONVERSION_SQL),
    "bonus_liability_monthly": (jobs.bonus_liability_monthly, trends.BONUS_LIABILITY_MONTHLY_SQL),
    "top_customers": (jobs.top_customers, value.TOP_CUSTOMERS_SQL),
    "abc_by_revenue_share": (jobs.abc_by_revenue_share, value.ABC_BY_REVENUE_SHARE_SQL),
    "bonus_balance": (jobs.bonus_balance, value.BONUS_BALANCE_SQL),
    "bonus_by_segment": (jobs.bonus_by_segment, value.BONUS_BY_SEGMENT_SQL),
    "refund_summary": (jobs.refund_summary, value.REFUND_SUMMARY_SQL),
    "segment_as_of": (jobs.segment_as_of, snapshots.SEGMENT_AS_OF_SQL),
    "segment_migration": (jobs.segment_migration, snapshots.SEGMENT_MIGRATION_SQL),
    "monthly_segment_snapshots": (jobs.monthly_segment_snapshots, snapshots.MONTHLY_SEGMENT_SNAPSHOTS_SQL),
    "rfm_code_transitions": (jobs.rfm_code_transitions, snapshots.RFM_CODE_TRANSITIONS_SQL),
    "grow_receipt_trend": (jobs.grow_receipt_trend, snapshots.GROW_RECEIPT_TREND_SQL),
    "card_registry_merge": (jobs.card_registry_merge, registry.CARD_REGISTRY_MERGE_SQL),
    "reachable_audience": (jobs.reachable_audience, registry.REACHABLE_AUDIENCE_SQL),
    "registered_never_bought": (jobs.registered_never_bought, registry.REGISTERED_NEVER_BOUGHT_SQL),
    "unregistered_buyers": (jobs.unregistered_buyers, registry.UNREGISTERED_BUYERS_SQL),
    "segment_birth_decade": (jobs.segment_birth_decade, registry.SEGMENT_BIRTH_DECADE_SQL),
    "sms_delivery_by_wave": (jobs.sms_delivery_by_wave, sms.SMS_DELIVERY_BY_WAVE_SQL),
    "card_contact_history": (jobs.card_contact_history, sms.CARD_CONTACT_HISTORY_SQL),
    "sms_wave_response": (jobs.sms_wave_response, sms.SMS_WAVE_RESPONSE_SQL),
    "wave_response_by_segment": (jobs.wave_response_by_segment, sms.WAVE_RESPONSE_BY_SEGMENT_SQL),
    "targeted_mailing_cost": (jobs.targeted_mailing_cost, sms.TARGETED_MAILING_COST_SQL),
    "second_purchase_timing": (jobs.second_purchase_timing, trends.SECOND_PURCHASE_TIMING_SQL),
    "customer_segment_history": (jobs.customer_segment_history, snapshots.CUSTOMER_SEGMENT_HISTORY_SQL),
    "segment_category_profile": (jobs.segment_category_profile, lines.SEGMENT_CATEGORY_PROFILE_SQL),
    "receipt_line_reconciliation": (jobs.receipt_line_reconciliation, lines.RECEIPT_LINE_RECONCILIATION_SQL),
    "refill_reminders": (jobs.refill_reminders, lines.REFILL_REMINDERS_SQL),
    "cross_sell_offers": (jobs.cross_sell_offers, baskets.CROSS_SELL_OFFERS_SQL),
    "campaign_uplift": (jobs.campaign_uplift, targeting.CAMPAIGN_UPLIFT_SQL),
    "mailing_budget_plan": (jobs.mailing_budget_plan, targeting.MAILING_BUDGET_PLAN_SQL),
    "tested_offer_mailing": (jobs.tested_offer_mailing, targeting.TESTED_OFFER_MAILING_SQL),
    "sms_consent_violations": (jobs.sms_consent_violations, sms.SMS_CONSENT_VIOLATIONS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)
