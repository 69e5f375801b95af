"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set if more than half the hashes of the
text's word shingles have it set. Two fingerprints that differ in at most
``2 k`` bits share a bit pattern within ``k`` bits of both, so every distinct
fingerprint is sent to all patterns in the ball of half the radius around it
and meets there exactly those it has to be linked with.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.common import bound_batches, cut_lineage
from cardwise.llm.components import connected_components

BITS = 64
HASH_SEED = 42


def _bit_table() -> np.ndarray:
    """For each byte value, which of its bits are set, lowest first."""
    return np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text as an unsigned integer; 0 when it has no words.

    A-Z count as a-z. Shingles keep their repeats; a text of fewer words than
    ``shingle`` has one, the whole sequence.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*[words[i:] for i in range(shingle)]) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(g), HASH_SEED) for g in grams], dtype="<u8")
    # Count byte values at each of the eight byte positions, then the bits they stand for.
    at = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(at.ravel(), minlength=2048).reshape(8, 256) @ _BITS_OF_BYTE
    return int(np.packbits(ones.ravel() * 2 > len(hashes), bitorder="little").view("<u8")[0])


_BITS_OF_BYTE = _bit_table()


def fingerprints(text: Column, shingle: int) -> Column:
    """SimHash of every text, its 64 bits held in a ``long``."""

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), shingle) for t in texts], dtype=np.uint64).view(np.int64))

    return simhash(text)


def _ball(radius: int) -> list[int]:
    """All patterns with at most ``radius`` bits set, as signed 64-bit numbers."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(BITS), n)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def near_duplicates(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (``long``) and ``component_id``.

    Documents whose fingerprints differ in at most ``max_bits`` bits (an even
    number) are linked, and ``component_id`` is the smallest id that links
    lead to. Null, empty and blank texts have fingerprint 0 and are linked
    like any other; repeated rows stay and share a component; documents
    without an id link others only through the ids that share their
    fingerprint. An empty table gives an empty one.

    Copies are reduced to one row per fingerprint before anything is emitted,
    and a pattern is reached by at most as many fingerprints as its ball has
    members, so no group grows with the corpus.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: a ball of half the radius has to cover it exactly")
    bound_batches(docs.sparkSession)
    marked = cut_lineage(docs.select(F.col(id_column).alias("id"), fingerprints(F.col("text"), shingle).alias("fingerprint")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("first")))
    masks = F.array(*[F.lit(m).cast("long") for m in _ball(max_bits // 2)])
    sent = distinct.filter("first is not null").select("first", "fingerprint", F.explode(masks).alias("mask"))
    met = sent.withColumn("pattern", F.col("fingerprint").bitwiseXOR(F.col("mask"))).withColumn(
        "least", F.min(F.struct("first", "fingerprint")).over(Window.partitionBy("pattern"))
    )
    links = met.filter(
        (F.col("least.first") != F.col("first")) & (F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("least.fingerprint"))) <= max_bits)
    ).select("first", F.col("least.first").alias("other"))
    joined = connected_components(links.distinct())
    groups = distinct.join(joined, F.col("first") == F.col("node"), "left").select("fingerprint", F.coalesce("component", "first").alias("component_id"))
    return marked.join(cut_lineage(groups), "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_column: str = "doc_id") -> DataFrame:
    """``docs`` without near duplicates: of each group, the document with the smallest id stays.

    Rows that repeat an id with the same text count as copies too; rows
    without an id are kept once per text.
    """
    marked = near_duplicates(docs, shingle, max_bits, id_column)
    dropped = marked.filter(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(dropped, id_column, "left_anti").select(*docs.columns).dropDuplicates([id_column, "text"])
