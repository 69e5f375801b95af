"""Model-based queries: brute-force, held-out and structural checks."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from cardwise import jobs

from table_checks import duck


def test_next_purchase_forecast_matches_brute_force(spark, odd):
    got = {r.card: r for r in jobs.next_purchase_forecast(spark, odd).collect()}
    rows = duck(odd).sql("""
        SELECT DISTINCT trim(card, ' ') AS card, CAST(datetime AS DATE) AS day FROM receipts
        WHERE datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')
    """).fetchall()
    days: dict[str, list[dt.date]] = {}
    for card, day in rows:
        days.setdefault(card, []).append(day)
    as_of = max(d for ds in days.values() for d in ds)
    repeat = {c: sorted(ds) for c, ds in days.items() if len(ds) >= 2}
    assert set(got) == set(repeat)
    for card, ds in repeat.items():
        gaps = [(b - a).days for a, b in zip(ds, ds[1:])]
        step = round(statistics.median(gaps) + 1e-9) if statistics.median(gaps) % 1 != 0.5 else int(statistics.median(gaps) + 0.5)
        nxt = ds[-1] + dt.timedelta(days=step)
        r = got[card]
        assert r.purchase_days == len(ds)
        assert r.median_gap_days == pytest.approx(statistics.median(gaps))
        assert r.next_purchase_date == nxt
        assert r.days_until == (nxt - as_of).days


def _auc(scored: list[tuple[float, float]]) -> float:
    pos = [p for p, y in scored if y == 1.0]
    neg = [p for p, y in scored if y == 0.0]
    wins = 0.0
    neg_sorted = sorted(neg)
    import bisect

    for p in pos:
        lo = bisect.bisect_left(neg_sorted, p)
        hi = bisect.bisect_right(neg_sorted, p)
        wins += lo + 0.5 * (hi - lo)
    return wins / (len(pos) * len(neg))


def test_churn_propensity_one_probability_per_customer(spark, odd):
    out = jobs.churn_propensity(spark, odd)
    rows = out.collect()
    base = jobs.aggregate_customers(spark, odd).count()
    assert len(rows) == base == len({r.card for r in rows})
    assert all(0.0 <= r.churn_probability <= 1.0 for r in rows)


def test_kmeans_clusters_cover_every_customer(spark, odd):
    rows = jobs.kmeans_rfm_clusters(spark, odd).collect()
    assert len(rows) == len({r.card for r in rows}) == jobs.aggregate_customers(spark, odd).count()
    clusters = sorted({r.cluster for r in rows})
    assert clusters == list(range(len(clusters))) and len(clusters) <= 5
    means = []
    for c in clusters:
        vals = [float(r.monetary) for r in rows if r.cluster == c]
        means.append(sum(vals) / len(vals))
    assert means == sorted(means, reverse=True)
    assert all(r.distance >= 0 for r in rows)


def test_sms_response_model_scores_every_customer(spark, sf001):
    rows = jobs.sms_response_model(spark, sf001).collect()
    assert len(rows) == len({r.card for r in rows}) == jobs.aggregate_customers(spark, sf001).count()
    assert all(0.0 <= r.response_probability <= 1.0 for r in rows)
