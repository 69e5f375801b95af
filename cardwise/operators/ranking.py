"""Exact tie-aware ranking without a single-partition window.

Scores and ABC classes depend on ``worse``: how many customers are strictly
worse on a metric. ``rank() OVER (ORDER BY metric)`` would compute it, but a
window with no partition key sends every customer to one task. Instead:

1. Each metric is oriented so larger is better and reduced to a histogram
   of ``(value, count)``; several metrics share one pass and one shuffle.
   Ties collapse into one row, so a value held by a third of all customers
   costs one row, not a hot task.
2. The histogram is split into value ranges at boundaries taken from
   ``percentile_approx`` over the distinct values. The approximation only
   balances the ranges; it never changes a result.
3. Inside each range a running sum (window partitioned by the range) gives
   the count below each value; per-range totals (at most
   ``metrics x buckets`` rows) give each range's offset.
4. ``worse = offset + count below``; the group size ``n`` comes with it.

A cut-point is then the least value whose ``worse`` reaches a fraction of
``n``; with a handful of cut-points per metric the result is one small row
that is broadcast back to score every customer with plain comparisons.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwise.operators.common import with_constants
from cardwise.session import checkpoint_root

# Common exact key type of the oriented metrics (ints, longs and money fit).
KEY = T.DecimalType(38, 2)
_ACCURACY = 10000


@dataclass(frozen=True)
class Metric:
    """A column to rank; ``higher_is_better`` orients it (recency is lower-better)."""

    name: str
    column: str
    higher_is_better: bool = True

    def key(self) -> Column:
        c = F.col(self.column)
        return (c if self.higher_is_better else -c).cast(KEY)


def _bucket_count(df: DataFrame, buckets: int | None) -> int:
    if buckets is not None:
        return max(1, int(buckets))
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200


def _count_up_to(bounds: Column, key: Column) -> Column:
    """How many of ``bounds`` do not exceed ``key``; 0 where there are none."""
    return F.coalesce(F.size(F.filter(bounds, lambda b: b <= key.cast("double"))), F.lit(0))


def exclusive_prefix_sums(
    table: DataFrame,
    key: str,
    columns: list[str],
    by: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Add ``<c>_before`` and ``<c>_total`` for each column ``c``.

    ``table`` has one row per ``(by..., key)``. ``<c>_before`` sums ``c``
    over rows of the same group with a smaller key; ``<c>_total`` sums the
    whole group. Keys are split into ranges at approximate quantiles; a
    window runs inside each range and per-range totals supply the offsets,
    so no task ever holds more than about one range of keys.
    """
    by = list(by)
    nb = _bucket_count(table, buckets)
    if nb > 1:
        probs = [i / nb for i in range(1, nb)]
        # The sums are not needed here; they keep the summed columns in this
        # aggregate so its input is the same plan as ``table`` and Spark
        # reuses that exchange instead of shuffling the keys a second time.
        bounds = table.agg(
            F.percentile_approx(F.col(key).cast("double"), probs, _ACCURACY).alias("_bounds"),
            *[F.sum(c).alias(f"_{c}_all") for c in columns],
        )
        # Every ``step``-th boundary narrows the search to ``step`` of them.
        step = math.isqrt(nb)
        marks = F.filter("_bounds", lambda _, i: (i + 1) % step == 0)
        below = _count_up_to(F.col("_marks"), F.col(key)) * step
        bucket = F.col("_below") + _count_up_to(F.slice("_bounds", F.col("_below") + 1, step), F.col(key))
        table = (
            with_constants(table, bounds.withColumn("_marks", marks))
            .withColumn("_below", below)
            .withColumn("_bucket", bucket)
            .drop("_bounds", "_marks", "_below", *[f"_{c}_all" for c in columns])
        )
    else:
        table = table.withColumn("_bucket", F.lit(0))

    running = Window.partitionBy(*by, "_bucket").orderBy(key).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = table.select(
        *table.columns, *[(F.sum(c).over(running) - F.col(c)).alias(f"_{c}_in") for c in columns]
    )

    # Per-range totals: at most ``buckets`` rows per group. The running offset
    # and the group total are windows over this small table with the same
    # partitioning and order, so they share one exchange and one sort.
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    per_range = table.groupBy(*by, "_bucket").agg(*[F.sum(c).alias(f"_{c}_b") for c in columns])
    totals = per_range.select(
        *by,
        "_bucket",
        *[F.coalesce(F.sum(f"_{c}_b").over(before), F.lit(0)).alias(f"_{c}_off") for c in columns],
        *[F.sum(f"_{c}_b").over(whole).alias(f"{c}_total") for c in columns],
    )
    if not by:
        # At most ``buckets`` rows: a fixed bound, safe to broadcast.
        totals = F.broadcast(totals)
    joined = within.join(totals, [*by, "_bucket"])
    return joined.select(
        *[c for c in table.columns if c != "_bucket"],
        *[(F.col(f"_{c}_off") + F.col(f"_{c}_in")).alias(f"{c}_before") for c in columns],
        *[f"{c}_total" for c in columns],
    )


def numbered(df: DataFrame, order: list[Column], by: list[str] | tuple[str, ...] = (), name: str = "number") -> DataFrame:
    """Add each row's place (from 1) in ``order`` within its group ``by``.

    Rows are split into ranges of the whole order, numbered within each range,
    and offset by the sizes of earlier ranges, so no task holds a whole group.
    ``order`` must leave no ties. The ranges are stored before they are
    counted, so that a lost executor can't change them.
    """
    by = list(by)
    checkpoint_root(df.sparkSession)
    ranges = df.repartitionByRange(*by, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.partitionBy(*by).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range and group.
    sizes = ranges.groupBy(*by, "_range").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(*by, "_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*by, "_range").orderBy(*order))
    within = ranges.withColumn("_place", place)
    return within.join(offsets, [*by, "_range"]).select(*df.columns, (F.col("_before") + F.col("_place")).alias(name))


def ranked_values(
    df: DataFrame,
    metrics: list[Metric],
    by: list[str] | tuple[str, ...] = (),
    buckets: int | None = None,
) -> DataFrame:
    """Histogram of each metric's distinct values with exact ``worse`` counts.

    Returns one row per ``(by..., metric, key)``: ``cnt`` rows hold the
    oriented value ``key``, ``worse`` rows of the same group and metric have
    a strictly smaller key, and ``n`` rows are in the group. Null metric
    values are not ranked.

    ``by`` ranks within groups (for example one group per snapshot date);
    keep it low-cardinality, since per-range totals grow with it.
    """
    by = list(by)
    grp = [*by, "metric"]
    entries = F.array(*[F.struct(F.lit(m.name).alias("metric"), m.key().alias("key")) for m in metrics])
    hist = (
        df.select(*by, F.inline(entries))
        .filter(F.col("key").isNotNull())
        .groupBy(*grp, "key")
        .agg(F.count(F.lit(1)).alias("cnt"))
    )
    ranked = exclusive_prefix_sums(hist, "key", ["cnt"], by=grp, buckets=buckets)
    return ranked.select(
        *grp,
        "key",
        "cnt",
        F.col("cnt_before").cast("bigint").alias("worse"),
        F.col("cnt_total").cast("bigint").alias("n"),
    )


def least_key_reaching(metric: str, num: int, den: int) -> Column:
    """Aggregate: least key of ``metric`` with ``den * worse >= num * n`` (null if none)."""
    cond = (F.col("metric") == F.lit(metric)) & (F.lit(den) * F.col("worse") >= F.lit(num) * F.col("n"))
    return F.min(F.when(cond, F.col("key")))


def key_to_value(key: Column, metric: Metric, dtype: T.DataType) -> Column:
    """Turn an oriented key back into the metric's own value and type."""
    return (key if metric.higher_is_better else -key).cast(dtype)


def meets(value: Column, cut: Column, metric: Metric) -> Column:
    """True when ``value`` is at least as good as ``cut`` (false for a null cut)."""
    cond = value >= cut if metric.higher_is_better else value <= cut
    return F.coalesce(cond, F.lit(False))


def count_met(value: Column, cuts: list[Column], metric: Metric) -> Column:
    """Number of cut-points ``value`` reaches, as an int."""
    total = F.lit(0)
    for c in cuts:
        total = total + F.when(meets(value, c, metric), F.lit(1)).otherwise(F.lit(0))
    return total.cast("int")
