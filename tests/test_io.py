"""Round trips through CSV and Parquet keep text, zeros, time values and nulls."""

from __future__ import annotations

import tempfile

from cardwise.sources import export_table, read_receipts, read_table


def test_csv_round_trip_keeps_every_row(spark, odd):
    receipts = read_table(spark, odd, "receipts")
    target = tempfile.mkdtemp(prefix="cardwise-csv-") + "/extract"
    export_table(receipts, target, format="csv")
    back = read_receipts(spark, target, format="csv")
    assert back.schema == receipts.schema
    assert back.count() == receipts.count()
    assert back.exceptAll(receipts).count() == 0
    assert receipts.exceptAll(back).count() == 0


def test_parquet_round_trip_and_column_subset(spark, odd):
    receipts = read_table(spark, odd, "receipts")
    target = tempfile.mkdtemp(prefix="cardwise-pq-") + "/extract"
    export_table(receipts, target, format="parquet")
    back = read_receipts(spark, target, format="parquet", columns=["card", "datetime"])
    assert back.columns == ["card", "datetime"]
    assert back.exceptAll(receipts.select("card", "datetime")).count() == 0


def test_csv_keeps_leading_zeros_and_cyrillic(spark):
    # Made-up rows: a legacy card with leading zeros, a padded card, a card with a newline.
    rows = [
        ("2024-01-02 03:04:05", "Аптека №1, ул. Ёлочная", "0012345678", "1.00", "0.00", "10.50", "10.50", 'a"b,c'),
        ("2024-01-02 03:04:06", "аптека №1 ", " 2700000000017 ", None, None, None, None, None),
        ("2024-01-02 03:04:07", None, "27\n", "0.00", "0.00", "-1.00", "-1.00", "x"),
    ]
    import datetime as dt
    from decimal import Decimal

    from cardwise.schema import RECEIPTS_SCHEMA

    data = [
        (dt.datetime.fromisoformat(d), s, c, *(Decimal(v) if v is not None else None for v in (e, sp, su, sd)), doc)
        for d, s, c, e, sp, su, sd, doc in rows
    ]
    df = spark.createDataFrame(data, RECEIPTS_SCHEMA)
    target = tempfile.mkdtemp(prefix="cardwise-csv-") + "/extract"
    export_table(df, target, format="csv")
    back = read_receipts(spark, target, format="csv")
    assert sorted(back.collect(), key=str) == sorted(df.collect(), key=str)
