"""Forecasts of future spend and revenue, learnt only from receipts up to a cut-off date.

Both compare the customer or pharmacy with the past of its own kind: how much
similar customers went on to spend half a year earlier, and how revenue moved
through the same months of the year before. Totals are exact decimals, so the
order of rows doesn't change a forecast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwise.functions.dates import FIRST_VALID_DAY, calendar_date, month_start
from cardwise.functions.shops import shop_key
from cardwise.operators.cards import valid_receipts
from cardwise.operators.common import share, with_constants
from cardwise.operators.shops import shop_directory
from cardwise.schema import MONEY, WIDE_MONEY

# Days added to a customer's age, so that the first purchase alone doesn't make a high daily spend.
SETTLING_DAYS = 30
# So many customers who did as the whole base are added to every cell, lest a few decide for many.
USUAL_CUSTOMERS = 5


def month_end(day: dt.date, months: int) -> dt.date:
    """Last day of the month ``months`` after that of ``day``."""
    following = day.year * 12 + day.month + months  # the month after, counted from year 0
    return dt.date(following // 12, following % 12 + 1, 1) - dt.timedelta(days=1)


def _spent(condition: Column) -> Column:
    return F.coalesce(F.sum(F.when(condition, F.col("summ_with_disc"))), F.lit(0)).cast(MONEY)


def customer_value_forecast(receipts: DataFrame, cutoff: str = "2024-06-30", months: int = 6) -> DataFrame:
    """Spend of every customer in the ``months`` after ``cutoff`` (a month end): forecast and actual.

    A customer's daily spend so far is carried on, scaled by how much of it
    customers of similar recency and frequency kept up in the ``months``
    before the cut-off. No forecast is below zero.
    """
    now = dt.date.fromisoformat(cutoff)
    then, end = month_end(now, -months), month_end(now, months)
    day = F.col("day")
    totals = []
    for name, date in (("then", then), ("now", now)):
        known = day <= F.lit(date)
        totals += [F.max(F.when(known, day)).alias(f"last_{name}"), F.count_if(known).alias(f"receipts_{name}"), _spent(known).alias(f"spent_{name}")]
    per_card = valid_receipts(receipts, end).withColumn("day", calendar_date("datetime")).groupBy("card").agg(
        F.min("day").alias("first"),
        *totals,
        _spent((day > F.lit(then)) & (day <= F.lit(now))).alias("kept_up"),
        _spent(day > F.lit(now)).alias("actual_spend"),
    )

    def state(name: str, date: dt.date, days: int) -> list[Column]:
        """What the customer would spend in ``days`` at the rate so far, and the cell of similar customers."""
        age = F.datediff(F.lit(date), "first") + SETTLING_DAYS
        expected = F.greatest(F.col(f"spent_{name}"), F.lit(0)).cast("double") * days / age
        # Cells double in width: from 0, 15, 45 and 105 days; from 1, 2, 4, ... 64 receipts.
        recency = F.floor(F.log2(F.datediff(F.lit(date), f"last_{name}") / 15 + 1))
        return [
            expected.cast(MONEY).alias("expected"),
            F.least(recency, F.lit(3)).alias("recency_cell"),
            F.least(F.floor(F.log2(f"receipts_{name}")), F.lit(6)).alias("frequency_cell"),
        ]

    cells = ["recency_cell", "frequency_cell"]
    learnt = per_card.filter("receipts_then > 0").select("kept_up", *state("then", then, (now - then).days))
    overall = learnt.agg(share(F.sum("kept_up"), F.sum("expected")).alias("_part"), (F.avg("expected").cast("double") * USUAL_CUSTOMERS).alias("_usual"))
    # At most 28 cells, whatever the number of customers.
    per_cell = F.broadcast(learnt.groupBy(*cells).agg(F.sum("kept_up").cast("double").alias("_kept"), F.sum("expected").cast("double").alias("_expected")))
    customers = per_card.filter("receipts_now > 0").select("card", "actual_spend", *state("now", now, (end - now).days))
    placed = with_constants(customers, overall).join(per_cell, cells, "left")
    cell_part = F.try_divide(F.col("_kept") + F.col("_usual") * F.col("_part"), F.col("_expected") + F.col("_usual"))
    part = F.greatest(F.coalesce(cell_part, "_part", F.lit(1.0)), F.lit(0.0))
    return placed.select("card", (F.col("expected").cast("double") * part).alias("predicted_spend"), "actual_spend")


def seasonal_revenue_forecast(receipts: DataFrame, shops: DataFrame, cutoff: str = "2024-05-31", ahead: int = 3, window: int = 6) -> DataFrame:
    """Revenue of every pharmacy in each of the ``ahead`` months after ``cutoff`` (a month end): forecast and actual.

    A pharmacy's monthly revenue of late moves on as that of the whole chain
    did a year earlier. "Of late" are up to ``window`` months for which a year
    earlier is on record. Without such months, revenue is carried on unchanged.
    """
    last = dt.date.fromisoformat(cutoff)
    coming = [month_end(last, i).replace(day=1) for i in range(1, ahead + 1)]
    recent = [month_end(last, -i).replace(day=1) for i in range(window)]
    dated = receipts.filter(F.col("datetime") >= F.lit(FIRST_VALID_DAY).cast("timestamp_ntz"))
    monthly = dated.groupBy(shop_key("shop").alias("_shop_key"), month_start("datetime").alias("month")).agg(F.sum("summ_with_disc").alias("revenue"))
    known_shops = monthly.join(shop_directory(shops), "_shop_key").withColumnRenamed("canonical_shop", "shop")

    def total(month: dt.date) -> Column:
        return F.coalesce(F.sum(F.when(F.col("month") == F.lit(month), F.col("revenue"))), F.lit(0)).cast(WIDE_MONEY)

    def year_before(month: dt.date) -> dt.date:
        return month.replace(year=month.year - 1)

    # One row: the chain's revenue a year before each month, and its first month on record.
    chain = known_shops.filter(F.col("month") <= F.lit(last)).agg(
        F.min("month").alias("_since"), *[total(year_before(m)).alias(f"_chain_{m:%Y_%m}") for m in recent + coming]
    )
    per_shop = known_shops.groupBy("shop").agg(*[total(m).alias(f"_{m:%Y_%m}") for m in recent + coming])
    placed = with_constants(shops.select("shop").join(per_shop, "shop", "left"), chain)

    comparable = F.coalesce(F.col("_since") <= F.lit(year_before(recent[0])), F.lit(False))
    used = {m: F.when(comparable, F.col("_since") <= F.lit(year_before(m))).otherwise(F.col("_since") <= F.lit(m)) for m in recent}

    def mean(prefix: str) -> Column:
        amounts = [F.when(used[m], F.col(f"{prefix}{m:%Y_%m}").cast("double")).otherwise(0.0) for m in recent]
        return share(sum(amounts, F.lit(0.0)), sum((F.when(used[m], 1).otherwise(0) for m in recent), F.lit(0)))

    rows = []
    for m in coming:
        season = F.when(comparable, share(F.col(f"_chain_{m:%Y_%m}"), mean("_chain_")))
        forecast = F.coalesce(mean("_") * F.coalesce(season, F.lit(1.0)), F.lit(0.0))
        actual = F.coalesce(F.col(f"_{m:%Y_%m}"), F.lit(0)).cast(WIDE_MONEY)
        rows.append(F.struct(F.lit(m).alias("month"), F.greatest(forecast, F.lit(0.0)).alias("predicted_revenue"), actual.alias("actual_revenue")))
    return placed.select("shop", F.inline(F.array(*rows)))
