"""Forecasts: held-out accuracy, and no influence of receipts after the cut-off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cardwise.operators import forecasts
from cardwise.schema import RECEIPTS_SCHEMA
from cardwise.sources.readers import read_table

from table_checks import duck

VALID = "datetime IS NOT NULL AND length(trim(card, ' ')) > 0 AND NOT regexp_matches(trim(card, ' '), '[^0-9]')"


def receipts_of(spark, rows):
    """Made-up receipts (datetime, shop, card, paid)."""
    data = [(dt.datetime.fromisoformat(t), shop, card, None, None, None, Decimal(paid), None) for t, shop, card, paid in rows]
    return spark.createDataFrame(data, RECEIPTS_SCHEMA)


def without_future(receipts, cutoff):
    """The same receipts with everything after ``cutoff`` changed, and one new customer since."""
    later = F.to_date("datetime") > F.lit(cutoff).cast("date")
    changed = receipts.withColumn("summ_with_disc", F.when(later, F.col("summ_with_disc") * 7).otherwise(F.col("summ_with_disc")).cast("decimal(18,2)"))
    return changed.filter(~later | (F.hash("doc_id") % 3 != 0))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_value_beats_carrying_on_recent_spend(spark, request, folder):
    folder = request.getfixturevalue(folder)
    receipts = read_table(spark, folder, "receipts")
    rows = forecasts.customer_value_forecast(receipts).collect()
    recent = dict(duck(folder).sql(f"""
        SELECT trim(card, ' '), greatest(coalesce(sum(summ_with_disc) FILTER (WHERE datetime >= '2024-01-01'), 0), 0)
        FROM receipts WHERE {VALID} AND datetime < '2024-07-01' GROUP BY 1""").fetchall())
    assert len(rows) == len(recent) and {r.card for r in rows} == set(recent)
    assert all(r.predicted_spend >= 0 for r in rows)
    error = sum(abs(r.predicted_spend - float(r.actual_spend)) for r in rows)
    assert error < sum(abs(float(recent[r.card]) - float(r.actual_spend)) for r in rows)
    best = sorted(rows, key=lambda r: -r.predicted_spend)[: len(rows) // 5]
    assert sum(r.actual_spend for r in best) >= sum(r.actual_spend for r in rows) / 2

    again = forecasts.customer_value_forecast(without_future(receipts, "2024-06-30")).collect()
    assert {r.card: r.predicted_spend for r in again} == {r.card: r.predicted_spend for r in rows}


def test_customer_value_by_hand(spark):
    # Customer 1 spent 1000 in the first 70 days, counted as 100, and kept up that rate exactly.
    rows = [("2023-10-22 10:00:00", "s", "1", "1000"), ("2024-03-01 10:00:00", "s", "1", "1820"), ("2024-06-30 23:00:00", "s", "2", "300"), ("2024-07-01 00:00:00", "s", "2", "-20")]
    found = {r.card: r for r in forecasts.customer_value_forecast(receipts_of(spark, rows)).collect()}
    assert set(found) == {"1", "2"}
    assert found["1"].predicted_spend == pytest.approx(2820 * 184 / (252 + 30), rel=1e-4)
    assert found["2"].predicted_spend == pytest.approx(300 * 184 / 30, rel=1e-4)
    assert found["2"].actual_spend == -20
    assert forecasts.customer_value_forecast(receipts_of(spark, [])).count() == 0


def test_seasonal_revenue_beats_last_month_and_last_year(spark, sf001):
    receipts, shops = (read_table(spark, sf001, name) for name in ("receipts", "shops"))
    for cutoff in ("2024-05-31", "2024-08-31"):
        last = dt.date.fromisoformat(cutoff)
        rows = forecasts.seasonal_revenue_forecast(receipts, shops, cutoff).collect()
        assert len(rows) == 3 * shops.count()
        revenue = {(s, m): float(v) for s, m, v in duck(sf001).sql("""
            SELECT s.shop, CAST(date_trunc('month', datetime) AS DATE), sum(summ_with_disc) FROM receipts r
            JOIN shops s ON replace(lower(trim(s.shop, ' ')), 'ё', 'е') = replace(lower(trim(r.shop, ' ')), 'ё', 'е') GROUP BY 1, 2""").fetchall()}
        error = {"model": 0.0, "month": 0.0, "year": 0.0}
        for r in rows:
            actual = revenue.get((r.shop, r.month), 0.0)
            assert float(r.actual_revenue) == pytest.approx(actual) and r.predicted_revenue >= 0
            guesses = {"model": r.predicted_revenue, "month": revenue.get((r.shop, last.replace(day=1)), 0.0), "year": revenue.get((r.shop, r.month.replace(year=2023)), 0.0)}
            for name, guess in guesses.items():
                error[name] += abs(guess - actual)
        assert error["model"] < min(error["month"], error["year"]), error
    again = forecasts.seasonal_revenue_forecast(without_future(receipts, cutoff), shops, cutoff).collect()
    assert {(r.shop, r.month): r.predicted_revenue for r in again} == {(r.shop, r.month): r.predicted_revenue for r in rows}


def test_seasonal_revenue_by_hand(spark):
    shops = spark.createDataFrame([("Ёлка", "c"), ("new", "c")], "shop string, city string")
    # A year earlier the chain fell from 100 in May to 50 in June and recovered to 200 in July; August had no receipts.
    past = [("2023-05-10 10:00:00", "Ёлка", None, "100"), ("2023-06-10 10:00:00", "ёлка", None, "50"), ("2023-07-10 10:00:00", " ЕЛКА", None, "200")]
    now = [("2024-05-10 10:00:00", "елка", None, "300"), ("2024-06-01 00:00:00", "Ёлка", None, "7"), ("1970-01-01 00:00:00", "Ёлка", None, "999")]
    found = {(r.shop, r.month.month): (r.predicted_revenue, r.actual_revenue) for r in forecasts.seasonal_revenue_forecast(receipts_of(spark, past + now), shops).collect()}
    assert found == {("Ёлка", 6): (150, 7), ("Ёлка", 7): (600, 0), ("Ёлка", 8): (0, 0), ("new", 6): (0, 0), ("new", 7): (0, 0), ("new", 8): (0, 0)}
    # Without a year on record, revenue is carried on.
    short = forecasts.seasonal_revenue_forecast(receipts_of(spark, now), shops).collect()
    assert {r.predicted_revenue for r in short if r.shop == "Ёлка"} == {300}
    assert {r.predicted_revenue for r in forecasts.seasonal_revenue_forecast(receipts_of(spark, []), shops).collect()} == {0}
