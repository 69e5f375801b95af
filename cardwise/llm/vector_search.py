"""Exact nearest vectors by inner product.

Candidates are searched from the longest vector to the shortest. Both sides
are rotated onto the corpus's principal axes, which gathers most of a product
in the first few coordinates; by Cauchy-Schwarz, the rest is at most the
product of the remaining lengths. A pair whose partial sum plus that bound
stays below the query's current k-th score is skipped, and a query ends once
even parallel vectors would. What survives is scored exactly in integers.

Candidates form blocks of bounded size by falling length. All queries first meet
the block of the longest, and its k-th score tells each query which of the other
blocks could hold anything better. The best of all blocks are ranked once more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwise.llm.common import cut_lineage
from cardwise.llm.vectors import EXACT, as_matrix, components, quantized
from cardwise.operators.common import with_constants
from cardwise.operators.ranking import numbered

QUERY_BLOCK = 4_096
CANDIDATE_BLOCK = 16_384
# Candidates scored at once; the first steps are short, as nothing can be skipped before k are found.
FIRST_STEP, LONGEST_STEP = 64, 2_048
# Relative rounding error allowed for in the bounds.
SLACK = 1e-9


def principal_axes(vectors: DataFrame, width: int) -> np.ndarray:
    """Right singular vectors of all ``vectors``, the strongest first, as columns.

    The matrix of component products is summed on the workers; the driver gets
    ``width`` squared numbers, whatever the number of vectors.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = as_matrix(pa.chunked_array([batch.column(0)]), width).astype(np.float64)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(width * width, dtype=np.int32)), pa.array(total.ravel())], names=["cell", "value"])

    cells = vectors.select("vector").mapInArrow(products, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value"))
    gram = np.zeros(width * width)
    for row in cells.collect():
        gram[row["cell"]] = row["value"]
    return np.linalg.eigh(gram.reshape(width, width))[1][:, ::-1]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray, k: int, floor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query: rows of query id, candidate id and score.

    Scores below a query's ``floor`` are left out. An id that several rows
    share takes one place, with its best score.
    """
    order = np.argsort(-(vectors.astype(np.float64) ** 2).sum(axis=1), kind="stable")
    ids, vectors = ids[order], vectors[order]
    q, v = queries @ axes, vectors @ axes
    head = max(1, axes.shape[1] // 4)
    q_norm, v_norm = np.linalg.norm(q, axis=1), np.linalg.norm(v, axis=1)
    q_rest, v_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(v[:, head:], axis=1)
    slack = SLACK * (1 + q_norm * v_norm.max(initial=0))
    small = (q_norm.max(initial=0) + 1) * (v_norm.max(initial=0) + 1) < EXACT
    kind = np.float64 if small else np.int64

    best = np.empty((0, 3), np.int64)  # query's row, score, candidate id
    floor = floor.astype(np.float64)
    at, step = 0, FIRST_STEP
    while at < len(ids):
        part = slice(at, at + step)
        at, step = at + step, min(2 * step, LONGEST_STEP)
        open_ = np.flatnonzero(q_norm * v_norm[part][0] + slack >= floor)
        if not len(open_):
            break
        bound = q[open_, :head] @ v[part, :head].T + np.outer(q_rest[open_], v_rest[part]) + slack[open_, None]
        rows, columns = np.nonzero((bound >= floor[open_, None]) & (query_ids[open_, None] != ids[part]))
        if not len(rows):
            continue
        some_rows, row_at = np.unique(rows, return_inverse=True)
        some_columns, column_at = np.unique(columns, return_inverse=True)
        exact = queries[open_[some_rows]].astype(kind) @ vectors[part][some_columns].astype(kind).T
        scores = exact[row_at, column_at].astype(np.int64)
        good = scores >= floor[open_[rows]]
        if not good.any():
            continue
        found = np.column_stack([open_[rows[good]], scores[good], ids[part][columns[good]]])
        best = np.concatenate([best, found])
        # Copies of a candidate must not take places from others, nor raise the floor.
        best = best[np.lexsort((-best[:, 1], best[:, 2], best[:, 0]))]
        best = best[np.concatenate([[True], (best[1:, [0, 2]] != best[:-1, [0, 2]]).any(axis=1)])]
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        starts = np.searchsorted(best[:, 0], best[:, 0])
        best = best[np.arange(len(best)) - starts < k]
        last = np.flatnonzero(np.arange(len(best)) - np.searchsorted(best[:, 0], best[:, 0]) == k - 1)
        floor[best[last, 0]] = best[last, 1]
    return query_ids[best[:, 0]], best[:, 2], best[:, 1]


def top_k(vectors: DataFrame, is_query: Column, k: int, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """For every row where ``is_query`` holds, the ``k`` other rows with the largest inner product.

    Components are first turned into ``floor(scale * x)``. Returns
    ``query_id``, ``rank`` from 1, the neighbour's id under ``id_column`` and
    the integer ``score``; ties go to the smaller id, and a query has fewer
    rows if there are fewer candidates. Rows whose id, vector or a component
    is null or not finite take no part. Shorter vectors count as if filled up
    with zeros. Of rows that repeat an id, the best-scoring one is listed.
    An empty table gives an empty one.
    """
    scaled = vectors.select(F.col(id_column).cast("long").alias("id"), quantized(F.col(vector_column), scale).alias("vector"), is_query.alias("asks"))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    valid = scaled.filter("id IS NOT NULL AND vector IS NOT NULL").withColumn("length", F.sqrt(square))
    candidates = cut_lineage(numbered(valid, [F.col("length").desc(), F.col("id")]).withColumn("slice", F.floor((F.col("number") - 1) / CANDIDATE_BLOCK)))
    width = max(1, components(candidates))
    axes = principal_axes(candidates, width)
    queries = candidates.filter("asks").select("id", "vector", "length")
    groups = -(-queries.count() // QUERY_BLOCK) or 1

    def search(asked: pa.Table, given: pa.Table) -> pa.Table:
        sides = [(t["id"].to_numpy(), as_matrix(t["vector"], width)) for t in (asked, given)]
        query_id, found, score = search_block(*sides[0], *sides[1], axes, k, asked["floor"].to_numpy())
        return pa.table({"query_id": query_id, "id": found, "score": score})

    def meet(asking: DataFrame, given: DataFrame) -> DataFrame:
        """The best of every slice that a query asks; ``asking`` has ``slice`` and ``floor``."""
        keys = ["query_block", "slice"]
        block = F.pmod(F.xxhash64("id", "vector"), F.lit(groups)).cast("int")
        # Aliases tell the columns from those of the queries, which come from the same table.
        own = [F.col(c).alias(c) for c in ("slice", "id", "vector")]
        copies = given.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("query_block"), *own)
        asked = asking.select(block.alias("query_block"), "slice", "id", "vector", "floor")
        return asked.groupBy(keys).cogroup(copies.groupBy(keys)).applyInArrow(search, "query_id long, id long, score long")

    lowest = F.lit(float("-inf"))
    longest = cut_lineage(meet(queries.withColumns({"slice": F.lit(0).cast("long"), "floor": lowest}), candidates.filter("slice = 0")))
    reached = longest.groupBy("query_id").agg(F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor"))
    # One number per further slice: the length of its longest vector, which bounds all scores there.
    reach = candidates.filter("slice > 0").groupBy("slice").agg(F.max("length").alias("length")).agg(F.collect_list(F.struct("slice", "length")).alias("reach"))
    floors = queries.join(reached, F.col("id") == F.col("query_id"), "left").withColumn("floor", F.coalesce("floor", lowest))
    promising = F.filter("reach", lambda s: s["length"] * F.col("length") * (1 + SLACK) + SLACK >= F.col("floor"))
    further = with_constants(floors, reach).select("id", "vector", "floor", F.explode(promising["slice"]).alias("slice"))
    found = longest.unionByName(meet(further, candidates.filter("slice > 0")))

    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.col("score").desc(), "id"))
    once = found.groupBy("query_id", "id").agg(F.max("score").alias("score"))
    return once.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
