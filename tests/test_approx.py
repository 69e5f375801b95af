"""Approximate queries stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import pytest

from cardwise import jobs

from table_checks import duck
from cardwise.operators import scoring, shops


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_customer_count_within_five_percent(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    got = {(r.shop, r.month): (r.customers, r.receipts) for r in jobs.approx_customer_count(spark, folder).collect()}
    exact_sql = shops.HOME_SHOP_SQL.split("v AS")[0].rstrip().rstrip(",") + """
    SELECT canonical_shop AS shop, CAST(date_trunc('month', datetime) AS DATE) AS month,
           count(DISTINCT trim(card, ' ')) AS customers, count(*) AS receipts
    FROM r WHERE datetime IS NOT NULL AND card_status = 'valid' AND canonical_shop IS NOT NULL GROUP BY 1, 2
    """
    exact = {(s, m): (c, n) for s, m, c, n in duck(folder).sql(exact_sql).fetchall()}
    assert set(got) == set(exact)
    for key, (c, n) in exact.items():
        assert got[key][1] == n
        assert abs(got[key][0] - c) <= 0.05 * c


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_percentiles_rank_error(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    monies = sorted(r[0] for r in duck(folder).sql(f"SELECT monetary FROM ({scoring.SEGMENT_CUSTOMERS_SQL})").fetchall())
    n = len(monies)
    rows = jobs.approx_monetary_percentiles(spark, folder).collect()
    assert [r.q for r in rows] == [0.1, 0.25, 0.5, 0.75, 0.9, 0.99]
    for r in rows:
        target = math.ceil(r.q * n)
        positions = [i + 1 for i, v in enumerate(monies) if v == r.value]
        assert positions, "value must be an actual customer's spend"
        assert min(abs(p - target) for p in positions) <= 0.01 * n


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_approx_scores_near_boundaries_only(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact_rows = duck(folder).sql(f"""
        SELECT card, r_score, f_score, m_score,
               rank() OVER (ORDER BY recency_days DESC) - 1 AS wr,
               rank() OVER (ORDER BY frequency) - 1 AS wf,
               rank() OVER (ORDER BY monetary) - 1 AS wm, count(*) OVER () AS n
        FROM ({scoring.SEGMENT_CUSTOMERS_SQL})""").fetchall()
    exact = {r[0]: r[1:] for r in exact_rows}
    approx_rows = jobs.approx_rfm_scores(spark, folder).collect()
    assert len(approx_rows) == len(exact)
    for a in approx_rows:
        r, f, m, wr, wf, wm, n = exact[a.card]
        for got, want, worse in ((a.r_score, r, wr), (a.f_score, f, wf), (a.m_score, m, wm)):
            if got != want:
                assert abs(got - want) == 1
                j = max(got, want) - 1
                assert abs(worse - j * n / 5) <= 0.01 * n
    # Equal values share a score; better values never score lower.
    by_f = {}
    for a in approx_rows:
        by_f.setdefault(a.frequency, set()).add(a.f_score)
    assert all(len(v) == 1 for v in by_f.values())
    ordered = sorted(by_f.items())
    scores = [next(iter(v)) for _, v in ordered]
    assert scores == sorted(scores)
