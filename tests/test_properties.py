"""Property tests: the segmentation equals a brute-force reading of its rules on random receipts."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwise.operators import scoring
from cardwise.schema import RECEIPTS_SCHEMA

# Made-up card values: valid numbers (one padded), an offline string, blanks and null.
CARDS = ["0001", " 0001", "0002", "2700000000017", "02", "2", "abc", "", " ", None, "12\t"]
DAY0 = dt.datetime(2024, 1, 1)

receipt = st.tuples(
    st.one_of(st.none(), st.integers(0, 400).map(lambda h: DAY0 + dt.timedelta(hours=h * 7))),
    st.sampled_from(CARDS),
    st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: Decimal(c) / 100)),
)


def brute_force(rows, levels=5):
    per = {}
    for ts, card, amount in rows:
        if ts is None or card is None:
            continue
        key = card.strip(" ")
        if not key or any(ch not in "0123456789" for ch in key):
            continue
        last, freq, money = per.get(key, (None, 0, Decimal(0)))
        last = ts if last is None or ts > last else last
        per[key] = (last, freq + 1, money + (amount if amount is not None else 0))
    if not per:
        return {}
    as_of = max(v[0].date() for v in per.values())
    metrics = {k: ((as_of - v[0].date()).days, v[1], v[2]) for k, v in per.items()}
    n = len(metrics)
    out = {}
    for k, (rec, freq, mon) in metrics.items():
        wr = sum(1 for r, _, _ in metrics.values() if r > rec)
        wf = sum(1 for _, f, _ in metrics.values() if f < freq)
        wm = sum(1 for _, _, m in metrics.values() if m < mon)
        scores = [1 + (levels * w) // n for w in (wr, wf, wm)]
        abc = "A" if 100 * wm >= 80 * n else "B" if 100 * wm >= 50 * n else "C"
        out[k] = (rec, freq, mon, "".join(map(str, scores)), abc)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(receipt, max_size=40))
def test_segments_match_brute_force(spark, rows):
    data = [(ts, "shop", card, None, None, amount, amount, "doc") for ts, card, amount in rows]
    df = spark.createDataFrame(data, RECEIPTS_SCHEMA)
    got = {
        r.card: (r.recency_days, r.frequency, r.monetary, r.rfm_code, r.abc_class)
        for r in scoring.segment_customers(df, buckets=3).collect()
    }
    assert got == brute_force(rows)
