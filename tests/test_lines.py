"""What customers buy: hand-made lines with repeats, reused document numbers, returns and ties."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import defaultdict
from decimal import Decimal

import pytest

from cardwise import jobs
from cardwise.operators import baskets, lines, paths
from cardwise.schema import RECEIPT_LINES_SCHEMA, RECEIPTS_SCHEMA

from table_checks import duck


def receipts_of(spark, rows):
    """Made-up receipts (day, card, document number, amount)."""
    data = [(dt.datetime.fromisoformat(d), "s", card, None, None, None if v is None else Decimal(v), Decimal(1), doc) for d, card, doc, v in rows]
    return spark.createDataFrame(data, RECEIPTS_SCHEMA)


def lines_of(spark, rows):
    """Made-up lines (id, document number, product, category, quantity, amount)."""
    return spark.createDataFrame([(*r[:5], None if r[5] is None else Decimal(r[5])) for r in rows], RECEIPT_LINES_SCHEMA)


def test_category_profile(spark):
    receipts = receipts_of(spark, [
        ("2024-01-01", " 1 ", "d1", 1), ("2024-01-02", "1", "d1", 1), ("2024-01-01", "2", "d2", 1), ("2024-01-01", "x", "d2", 1),
        ("2024-01-01", "1", "shared", 1), ("2024-01-01", "2", "shared", 1), ("2024-01-01", None, "nobody", 1), ("2024-01-01", "3", None, 1),
    ])
    bought = [
        (1, "d1", "p", "Skin ", 1, 30), (1, "d1", "p", "Skin ", 1, 30), (2, "d1", "p", None, 1, 10), (3, "d2", "p", "skin", -1, -20),
        (4, "shared", "p", "skin", 1, 99), (5, "nobody", "p", "skin", 1, 99), (6, None, "p", "skin", 1, 99), (7, "d2", "p", " ", 1, None), (8, "D1", "p", "skin", 1, 99),
    ]
    segments = spark.createDataFrame([("1", "A"), ("2", "C"), ("3", "C")], "card string, abc_class string")
    found = {(r[0], r[1]): tuple(r[2:]) for r in lines.segment_category_profile(lines_of(spark, bought), receipts, segments).collect()}
    assert found == {
        ("A", "skin"): (1, 30, 0.75, 1.5), ("A", "unknown"): (1, 10, 0.25, 0.5),
        ("C", "skin"): (1, -20, 1.0, 2.0), ("C", "unknown"): (1, 0, 0.0, 0.0),
    }


def test_reconciliation_keeps_every_line_once(spark, tmp_path):
    receipts = receipts_of(spark, [
        ("2024-01-05", "1", "same", 30), ("2024-01-05", "1", "same", 30), ("2024-01-05", "1", "off", 30), ("2024-01-05", None, "alone", 30),
        ("2024-01-05", "1", "gap", None), ("2023-12-31", "1", "old", 5), ("2024-01-05", "1", None, 5),
    ])
    bought = lines_of(spark, [
        (1, "same", "p", "c", 1, 10), (2, "same", "p", "c", 1, 20), (2, "same", "p", "c", 1, 20), (3, "off", "p", "c", 1, 29),
        (4, "gap", "p", "c", 1, 0), (5, "old", "p", "c", 1, 5), (6, None, "p", "c", 1, 5),
    ])
    documents = lines.receipt_line_reconciliation(bought, receipts)
    assert {r.doc_id: (r.receipts, r.lines, r.status) for r in documents.collect()} == {
        "same": (1, 2, "matched"), "off": (1, 1, "different"), "alone": (1, 0, "no_lines"), "gap": (1, 1, "unclear"), "old": (0, 1, "no_receipt"),
    }
    assert sorted((r.line_id, r.clean) for r in lines.split_lines(bought, documents).collect()) == [(i, i < 3) for i in range(1, 7)]


def test_refills(spark):
    receipts = receipts_of(spark, [(f"2024-{m:02}-01", "1", f"d{m}", 1) for m in (1, 2, 3, 4)] + [("2024-04-01", "2", "e", 1)])
    bought = [(m, f"d{m}", " drops", "c", 1, 5) for m in (1, 2, 3)] + [(9, "d3", "drops ", "c", 2, 5), (10, "d4", "drops", "c", -1, -5), (11, "e", "drops", "c", 1, 5)]
    customers = spark.createDataFrame([("1", dt.datetime(2024, 3, 20))], "card string, last_purchase timestamp_ntz")
    current = spark.createDataFrame([("1", "p", True), ("2", "p", True)], "card string, phone_hash string, sms_consent boolean")
    found = lines.refill_reminders(lines_of(spark, bought), receipts, customers, current).collect()
    assert [tuple(r) for r in found] == [("1", "drops", 3, 30.0, dt.date(2024, 3, 1), dt.date(2024, 3, 31))]
    assert lines.refill_reminders(lines_of(spark, bought), receipts, customers, current, ahead=10).count() == 0


def test_cross_selling(spark):
    # a goes with b and c equally often, so the smaller name wins; c suggests d more strongly than a does.
    sold = {("a", "b"): 4, ("a", "c"): 4, ("c", "d"): 3, ("a", "d"): 1, ("d",): 1}
    bought, number = [], itertools.count()
    for products, times in sold.items():
        for _ in range(times):
            document = f"b{next(number)}"
            bought += [(next(number), document, f" {p} ", "c", 1, 1) for p in products for _ in (1, 2)]
    bought += [(next(number), doc, p, "c", q, 1) for doc, p, q in [("x", "a", 1), ("y", "c", 1), ("y", "b", -1), ("z", "lonely", 1), (None, "b", 1), ("x", " ", 1)]]
    receipts = receipts_of(spark, [("2024-01-01", "1", "x", 1), ("2024-01-01", "2", "x", 1), ("2024-01-02", "2", "y", 1), ("2024-01-01", "3", "z", 1), ("2024-01-01", "4", "x", 1)])
    audience = spark.createDataFrame([("1",), ("2",), ("3",)], "card string")
    found = baskets.cross_sell_offers(lines_of(spark, bought), receipts, audience, least_together=3).collect()
    # Product a is in 10 baskets, c in 8.
    assert sorted(map(tuple, found)) == [("1", "b", "a", 4 / 10), ("2", "b", "a", 4 / 10)]
    pairs = {(r.a, r.b): r.confidence for r in baskets.product_pairs(baskets.baskets(lines_of(spark, bought)), 3).collect()}
    assert pairs == {("a", "b"): 0.4, ("b", "a"): 1.0, ("a", "c"): 0.4, ("c", "a"): 0.5, ("c", "d"): 0.375, ("d", "c"): 0.6}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_category_paths_equal_brute_force(spark, request, folder):
    folder = request.getfixturevalue(folder)
    rows = duck(folder).sql(f"""
        WITH {lines._OWNED_SQL} SELECT DISTINCT card, day, replace({lines._CATEGORY_SQL}, '>', '/') FROM l JOIN o USING (doc_id) WHERE quantity >= 1
    """).fetchall()
    history = defaultdict(list)
    for card, day, category in sorted(rows):
        history[card].append((day, category))
    least = max(10, len(history) / 20)
    categories = {c for _, _, c in rows}

    def follow(reached: dict, category: str) -> dict:
        """Earliest later day on which each customer buys the category."""
        found = {card: min((d for d, c in history[card] if c == category and d > day), default=None) for card, day in reached.items()}
        return {card: day for card, day in found.items() if day}

    expected, level = {}, {(): {card: dt.date.min for card in history}}
    while level:
        longer = {(*path, c): follow(reached, c) for path, reached in level.items() for c in categories}
        longer = {path: reached for path, reached in longer.items() if len(reached) >= least}
        expected |= {" > ".join(p): (len(p), len(r), len(r) / len(level[p[:-1]])) for p, r in longer.items() if len(p) > 1}
        level = longer
    found = {r.path: (r.steps, r.customers, pytest.approx(r.share)) for r in jobs.next_category_paths(spark, folder).collect()}
    assert found == expected and len(found) > 100


def test_category_paths_of_few_customers(spark):
    receipts, bought = receipts_of(spark, [("2024-01-01", "1", "d", 1)]), lines_of(spark, [(1, "d", "p", "c", 1, 1)])
    assert paths.next_category_paths(bought, receipts).count() == 0
    assert paths.next_category_paths(bought.limit(0), receipts).columns == ["path", "steps", "customers", "share"]
