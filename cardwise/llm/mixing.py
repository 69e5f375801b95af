"""Mix the sources of a corpus to target weights by repeating documents.

Words are summed per source, each source gets a target and with it a
repetition rate, and every document is taken ``floor(rate)`` times plus one
more time with the probability of the fraction. That last draw comes from a
hash of the document, so reruns and retried tasks take the same documents.

All of it is DataFrame expressions. Sources are reduced map-side before any
exchange, so one source may hold most of the corpus; the table of sources is
stored, and Spark broadcasts it if its real size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.common import WORD, store

# How many seeds of the fractional draw are tried per source. The one whose
# words come nearest to the target is used; long documents would otherwise
# move small sources far from it.
TRIED_SEEDS = 16


def word_count(text: Column) -> Column:
    """Words of ``text``; 0 when it is null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Give the sources, by code point and null last, the weights of ``cycle`` in turn.

    ``sources`` has one row per source, so its one window task stays small.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn(
        "weight", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), (F.pmod(place, F.lit(len(cycle))) + 1).cast("int"))
    )


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Add ``target``: the words to take from each source.

    ``sources`` has ``source``, ``source_size`` and ``weight``. The targets add
    up to ``share`` times all words and follow the weights, but none exceeds
    ``most`` times its source's size; what is cut off goes to the others by
    weight. With sources ordered by how soon they fill up, ``level`` is the
    words per unit of weight once all earlier ones are full. It grows up to
    the level at which nobody else fills up and falls after that.
    """
    order = Window.orderBy((F.col("source_size") / F.col("weight")).asc(), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(0))
    cap = F.col("source_size") * F.lit(float(most))
    total = F.sum("source_size").over(everything) * F.lit(float(share))
    return (
        sources.withColumn("_level", (total - F.coalesce(F.sum(cap).over(before), F.lit(0.0))) / F.sum("weight").over(rest))
        .withColumn("target", F.least(cap, F.max("_level").over(everything) * F.col("weight")))
        .drop("_level")
    )


def _extra(key: Column, seed: Column, fraction: Column) -> Column:
    """1 with probability ``fraction``, as the hash of the document decides, else 0."""
    uniform = F.shiftrightunsigned(F.xxhash64(key, seed), 11) * F.lit(2.0**-53)
    return (uniform < fraction).cast("int")


def mix_sources(
    docs: DataFrame,
    share: float = 1.5,
    most: float = 2.0,
    cycle: tuple[float, ...] = (5.0, 2.0, 1.0),
    id_column: str = "doc_id",
) -> DataFrame:
    """Add to every document how often the mix takes it.

    Adds ``mix_size`` (words of the text), ``mix_source_size`` (words of its
    source), ``mix_target`` (words wanted from its source) and ``mix_copies``.
    A null text counts no words, a null source is a source of its own, and
    repeated rows share one draw. An empty table gives an empty one. Other
    columns pass through; names starting with ``mix_`` are taken by this
    operator and replaced if present.
    """
    plain = docs.drop(*[c for c in docs.columns if c.lower().startswith("mix_")])
    key = F.xxhash64(F.col(id_column), F.col("text"))
    sized = store(plain.select("source", key.alias("key"), word_count(F.col("text")).alias("size")), "mix-sizes")
    targets = source_targets(
        cycled_weights(sized.groupBy("source").agg(F.sum("size").alias("source_size")), cycle), share, most
    ).withColumn("rate", F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = store(targets, "mix-targets")
    fraction = F.col("rate") - F.floor("rate")
    taken = (
        sized.join(targets.select(F.col("source").alias("_source"), "rate"), F.col("source").eqNullSafe(F.col("_source")))
        .groupBy("source")
        .agg(*[F.sum(F.col("size") * (F.floor("rate") + _extra(F.col("key"), F.lit(s), fraction))).alias(f"s{s}") for s in range(TRIED_SEEDS)])
    )
    miss = F.array_min(F.array(*[F.struct(F.abs(F.col(f"s{s}") - F.col("target")), F.lit(s).alias("seed")) for s in range(TRIED_SEEDS)]))
    chosen = store(
        taken.withColumnRenamed("source", "_source")
        .join(targets, F.col("source").eqNullSafe(F.col("_source")))
        .select(
            F.col("_source").alias("mix_source"),
            F.col("source_size").alias("mix_source_size"),
            F.col("target").alias("mix_target"),
            F.floor("rate").alias("mix_whole"),
            fraction.alias("mix_fraction"),
            miss.getField("seed").alias("mix_seed"),
        ),
        "mix-rates",
    )
    # ``plain`` has no names starting with ``mix_``, so none is ambiguous here.
    extra = _extra(F.xxhash64(plain[id_column], plain["text"]), F.col("mix_seed"), F.col("mix_fraction"))
    return plain.join(chosen, plain["source"].eqNullSafe(F.col("mix_source")), "left").select(
        *[plain[c] for c in plain.columns],
        word_count(plain["text"]).alias("mix_size"),
        "mix_source_size",
        "mix_target",
        (F.col("mix_whole") + extra).cast("int").alias("mix_copies"),
    )


def emit_copies(mixed: DataFrame) -> DataFrame:
    """Repeat every document ``mix_copies`` times and drop the operator's own columns."""
    own = [c for c in mixed.columns if c.startswith("mix_")]
    # A document is taken at most a few times, so the array is short.
    return mixed.withColumn("mix_copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).drop("mix_copy", *own)
