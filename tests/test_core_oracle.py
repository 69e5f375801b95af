"""Each core query equals its reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from cardwise import jobs
from cardwise.operators import campaigns, cards, metrics, reports, scoring

from table_checks import assert_same_rows, duck

CASES = {
    "classify_cards": (jobs.classify_cards, cards.CLASSIFY_CARDS_SQL),
    "filter_valid_cards": (jobs.filter_valid_cards, cards.FILTER_VALID_CARDS_SQL),
    "card_status_counts": (jobs.card_status_counts, cards.CARD_STATUS_COUNTS_SQL),
    "aggregate_customers": (jobs.aggregate_customers, metrics.AGGREGATE_CUSTOMERS_SQL),
    "recency": (jobs.recency, metrics.RECENCY_SQL),
    "frequency": (jobs.frequency, metrics.FREQUENCY_SQL),
    "monetary": (jobs.monetary, metrics.MONETARY_SQL),
    "customer_base_size": (jobs.customer_base_size, metrics.CUSTOMER_BASE_SIZE_SQL),
    "segment_customers": (jobs.segment_customers, scoring.SEGMENT_CUSTOMERS_SQL),
    "score_cutpoints": (jobs.score_cutpoints, scoring.SCORE_CUTPOINTS_SQL),
    "rfm_scores": (jobs.rfm_scores, scoring.RFM_SCORES_SQL),
    "rfm_tiers": (jobs.rfm_tiers, scoring.RFM_TIERS_SQL),
    "select_subgroup": (jobs.select_subgroup, campaigns.SELECT_SUBGROUP_SQL),
    "audience_retain": (jobs.audience_retain, campaigns.AUDIENCE_RETAIN_SQL),
    "audience_winback": (jobs.audience_winback, campaigns.AUDIENCE_WINBACK_SQL),
    "audience_grow": (jobs.audience_grow, campaigns.AUDIENCE_GROW_SQL),
    "audience_convert": (jobs.audience_convert, campaigns.AUDIENCE_CONVERT_SQL),
    "assign_campaigns": (jobs.assign_campaigns, campaigns.ASSIGN_CAMPAIGNS_SQL),
    "rf_grid": (jobs.rf_grid, reports.RF_GRID_SQL),
    "rfm_summary": (jobs.rfm_summary, reports.RFM_SUMMARY_SQL),
    "abc_summary": (jobs.abc_summary, reports.ABC_SUMMARY_SQL),
    "campaign_summary": (jobs.campaign_summary, reports.CAMPAIGN_SUMMARY_SQL),
    "abc_classes": (jobs.abc_classes, scoring.ABC_CLASSES_SQL),
    "rfm_code": (jobs.rfm_code, scoring.RFM_CODE_SQL),
    "mailing_list": (jobs.mailing_list, campaigns.CAMPAIGN_MAILING_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)
