"""Jobs that write files return the same rows as their reference SQL."""

from __future__ import annotations

import pytest

from cardwise import jobs
from cardwise.operators import campaigns, registry, reports
from cardwise.plans import ingest, mailing
from cardwise.sources import readers

from table_checks import assert_same_rows, duck

CASES = {
    "campaign_mailing": (jobs.campaign_mailing, campaigns.CAMPAIGN_MAILING_SQL),
    "export_mailing_files": (jobs.export_mailing_files, mailing.EXPORT_MAILING_FILES_SQL),
    "segmentation_report": (jobs.segmentation_report, reports.SEGMENTATION_REPORT_SQL),
    "home_shop_mailing_lists": (jobs.home_shop_mailing_lists, mailing.HOME_SHOP_MAILING_LISTS_SQL),
    "consented_mailing_list": (jobs.consented_mailing_list, registry.CONSENTED_MAILING_LIST_SQL),
    "ingest_receipts": (jobs.ingest_receipts, ingest.INGEST_RECEIPTS_SQL),
    "read_receipts": (jobs.read_receipts_extract, readers.READ_RECEIPTS_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, name, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    job, sql = CASES[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)
