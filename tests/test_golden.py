"""Hand-made receipts covering ties, refunds, null amounts, invalid cards and every campaign."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from cardwise.operators import campaigns, cards, scoring
from cardwise.schema import RECEIPTS_SCHEMA

# Made-up receipts for the test: (datetime, shop, card, earned, spent, summ, summ_with_disc, doc_id).
GOLDEN = [
    ("2024-01-15 10:00:00", "Магазин 1", "0001", 10, 0, "1000.00", "1000.00", "d01"),
    ("2024-03-15 10:00:00", "Магазин 2", "0001", 10, 100, "1100.00", "1000.00", "d02"),
    ("2024-05-15 10:00:00", "Магазин 1", "0001", 15, 0, "1500.00", "1500.00", "d03"),
    ("2024-06-30 00:00:01", "Магазин 1", "0001", 15, 0, "1500.00", "1500.00", "d04"),
    ("2024-02-01 12:00:00", "Магазин 1", "0002", 20, 0, "2000.00", "2000.00", "d05"),
    ("2024-03-01 12:00:00", "Магазин 1", "0002", 20, 0, "2000.00", "2000.00", "d06"),
    ("2024-06-20 09:00:00", "Магазин 2", "0003", 7, 0, "700.00", "700.00", "d07"),
    ("2024-06-20 18:00:00", "Магазин 2", "0003", 8, 0, "800.00", "800.00", "d08"),
    ("2024-04-01 11:00:00", "Магазин 2", "0004", 12, 0, "1600.00", "1200.00", "d09"),
    ("2024-06-10 08:00:00", "Магазин 1", "0005", 9, 0, "900.00", "900.00", "d10"),
    ("2024-05-10 20:00:00", "Магазин 1", "0006", 4, 0, "400.00", "400.00", "d11"),
    ("2024-06-10 20:00:00", "Магазин 1", "0006", 5, 0, "500.00", "500.00", "d12"),
    ("2024-06-01 13:00:00", "Магазин 2", "0007", 1, 0, "100.10", "100.10", "d13"),
    ("2024-06-15 13:00:00", "Магазин 2", "0007", 1, 0, "100.10", "100.10", "d14"),
    ("2024-06-29 23:59:59", "Магазин 2", "0007", 1, 0, "100.10", "100.10", "d15"),
    ("2024-06-25 14:00:00", "Магазин 1", "0008", 2, 0, "250.00", "250.00", "d16"),
    ("2024-01-31 15:00:00", "Магазин 2", "0009", 1, 0, "150.00", "150.00", "d17"),
    ("2024-02-01 15:00:00", "Магазин 2", "0009", 0, 0, "-50.00", "-50.00", "d18"),
    ("2024-01-01 16:00:00", "Магазин 1", "0010", 0, 0, "80.00", None, "d19"),
    ("2024-07-05 10:00:00", "Магазин 1", "enc-9f3a", 0, 0, "9999.00", "9999.00", "d20"),
    ("2024-06-05 10:00:00", "Магазин 2", "0001x", 0, 0, "60.00", "60.00", "d21"),
    ("2024-06-06 10:00:00", "Магазин 2", None, 0, 0, "70.00", "70.00", "d22"),
]

# card: (recency_days, frequency, monetary, rfm_code, code at 3 levels, abc_class, campaign)
EXPECTED = {
    "0001": (0, 4, "5000.00", "555", "333", "A", "retain"),
    "0002": (121, 2, "4000.00", "235", "123", "A", "winback"),
    "0003": (10, 2, "1500.00", "434", "223", "B", "grow"),
    "0004": (90, 1, "1200.00", "214", "112", "B", "winback"),
    "0005": (20, 1, "900.00", "313", "212", "C", "convert"),
    "0006": (20, 2, "900.00", "333", "222", "C", "grow"),
    "0007": (1, 3, "300.30", "552", "331", "C", "grow"),
    "0008": (5, 1, "250.00", "412", "311", "C", "convert"),
    "0009": (150, 2, "100.00", "131", "121", "C", "none"),
    "0010": (181, 1, "0.00", "111", "111", "C", "convert"),
}


def _dec(v):
    return None if v is None else Decimal(str(v))


def golden(spark, rows=GOLDEN):
    data = [
        (dt.datetime.fromisoformat(d), shop, card, _dec(e), _dec(s), _dec(su), _dec(sd), doc)
        for d, shop, card, e, s, su, sd, doc in rows
    ]
    return spark.createDataFrame(data, RECEIPTS_SCHEMA)


def test_card_status_counts(spark):
    statuses = [r.card_status for r in cards.classify_cards(golden(spark)).collect()]
    assert statuses.count("valid") == 19 and statuses.count("offline") == 2 and statuses.count("missing") == 1


def test_golden_segments(spark):
    seg = scoring.segment_customers(golden(spark))
    got = {r.card: r for r in campaigns.with_campaign(seg).collect()}
    tiers = {r.card: r.tier_code for r in scoring.rfm_tiers(golden(spark)).collect()}
    assert set(got) == set(EXPECTED)
    for card, (rec, freq, mon, code, code3, abc, campaign) in EXPECTED.items():
        r = got[card]
        assert (r.recency_days, r.frequency, r.monetary, r.rfm_code, r.abc_class, r.campaign) == (
            rec, freq, Decimal(mon), code, abc, campaign
        ), card
        assert tiers[card] == code3, card


def test_explicit_as_of_drops_later_receipts(spark):
    seg = {r.card: r for r in scoring.segment_customers(golden(spark), as_of="2024-03-01").collect()}
    assert set(seg) == {"0001", "0002", "0009", "0010"}
    assert seg["0002"].recency_days == 0


def test_empty_input_keeps_schema(spark):
    seg = scoring.segment_customers(golden(spark, []))
    assert seg.count() == 0
    assert seg.columns == scoring.SEGMENT_COLUMNS


def test_one_customer_and_all_tied(spark):
    one = scoring.segment_customers(golden(spark, GOLDEN[:1])).collect()
    assert [(r.rfm_code, r.abc_class) for r in one] == [("111", "C")]
    tied = [(f"2024-06-01 10:00:00", "s", f"{i:04d}", 0, 0, "10.00", "10.00", f"x{i}") for i in range(7)]
    rows = scoring.segment_customers(golden(spark, tied)).collect()
    assert {(r.rfm_code, r.abc_class) for r in rows} == {("111", "C")}


def test_card_edge_cases(spark):
    # Made-up card values exercising padding, blanks, a trailing newline and full-width digits.
    rows = [
        ("2024-06-01 10:00:00", "s", " 0001 ", 0, 0, "1.00", "1.00", "a"),
        ("2024-06-01 10:00:00", "s", "0001", 0, 0, "1.00", "1.00", "b"),
        ("2024-06-01 10:00:00", "s", "   ", 0, 0, "1.00", "1.00", "c"),
        ("2024-06-01 10:00:00", "s", "0002\n", 0, 0, "1.00", "1.00", "d"),
        ("2024-06-01 10:00:00", "s", "０００３", 0, 0, "1.00", "1.00", "e"),
        ("2024-06-01 10:00:00", "s", "\t0004", 0, 0, "1.00", "1.00", "f"),
        (None, "s", "0005", 0, 0, "1.00", "1.00", "g"),
        ("2024-06-01 10:00:00", "s", "0001", 0, 0, "1.00", "1.00", "b"),
    ]
    data = [
        (dt.datetime.fromisoformat(d) if d else None, shop, card, _dec(e), _dec(s), _dec(su), _dec(sd), doc)
        for d, shop, card, e, s, su, sd, doc in rows
    ]
    df = spark.createDataFrame(data, RECEIPTS_SCHEMA)
    statuses = [r.card_status for r in cards.classify_cards(df).collect()]
    assert statuses == ["valid", "valid", "missing", "offline", "offline", "offline", "valid", "valid"]
    seg = {r.card: r.frequency for r in scoring.segment_customers(df).collect()}
    assert seg == {"0001": 3}


@pytest.mark.parametrize("levels", [1, 10, 0])
def test_levels_out_of_range(spark, levels):
    with pytest.raises(ValueError):
        scoring.segment_customers(golden(spark), levels=levels)


def test_shares_must_sum_to_100(spark):
    with pytest.raises(ValueError):
        scoring.segment_customers(golden(spark), shares=(20, 30, 40))


def test_repeated_offer_campaign_fails(spark):
    offers = spark.createDataFrame([("retain", "a"), ("retain", "b")], "campaign string, offer string")
    seg = scoring.segment_customers(golden(spark))
    with pytest.raises(ValueError):
        campaigns.campaign_mailing(seg, offers)
