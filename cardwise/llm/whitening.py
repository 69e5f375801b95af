"""Whitening of embeddings by a covariance that is exact until its last step.

The covariance comes from variances alone, by the polarisation identity

    2 cov(i, j) = var(i + j) - var(i) - var(j).

Workers add up squares of centred integers for every dimension and every sum
of two dimensions. All of that is whole-number arithmetic, so neither the
order of rows nor their number costs precision; only the finished covariance
is rounded, and its eigenvectors turn vectors into uncorrelated components of
unit variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwise.llm.common import cut_lineage
from cardwise.llm.vectors import as_matrix, quantized
from cardwise.llm.vectors import components as longest

EXACT_SUM = pa.decimal128(38, 0)
# Numbers are squared in two halves, the lower of so many bits, to stay within 64 bits.
HALF = 24
# Rows squared at once: bounds memory, and sums of so many squared halves still fit.
ROWS = 512
# Centred numbers up to here are handled in 64 bits, larger ones as Python integers.
LARGEST = 2**47
# An eigenvalue below this share of the total variance is rounding error.
NOTHING = 1e-13


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``count`` fit vectors with ``sums`` per dimension.

    ``axes`` holds one unit eigenvector of the covariance per column,
    ``variances`` the eigenvalues, both from the largest down, and ``total``
    the sum of all eigenvalues.
    """

    count: int
    sums: tuple[int, ...]
    axes: np.ndarray
    variances: np.ndarray
    total: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        """``count * x - sums`` for every row, exact."""
        top = max(map(abs, self.sums), default=0) + self.count * int(np.abs(rows).max(initial=0))
        if top >= LARGEST:
            rows = rows.astype(object)
        return rows * self.count - np.array(self.sums, dtype=rows.dtype)


def squares(values: np.ndarray, axis: int) -> np.ndarray:
    """Exact sums of squares along ``axis``, as Python integers."""
    high, low = values >> HALF, values & ((1 << HALF) - 1)
    parts = [(a * b).sum(axis=axis).astype(object) for a, b in ((high, high), (high, low), (low, low))]
    return (parts[0] << 2 * HALF) + (parts[1] << HALF + 1) + parts[2]


def _summed(df: DataFrame, partial, cells: int) -> list[int]:
    """Totals of ``cells`` whole numbers that ``partial`` finds in every batch of vectors."""

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum((partial(batch.column(0)) for batch in batches), np.zeros(cells, object))
        values = pa.array([Decimal(int(v)) for v in total], EXACT_SUM)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(cells, dtype=np.int32)), values], names=["cell", "value"])

    out = [0] * cells
    for row in df.mapInArrow(per_task, "cell int, value decimal(38,0)").groupBy("cell").agg(F.sum("value").alias("value")).collect():
        out[row["cell"]] = int(row["value"])
    return out


def fit(vectors: DataFrame, width: int) -> Whitening:
    """Fit on every row of the column ``vector`` (``array<long>``), shorter ones filled up with zeros.

    The driver gets one number per pair of dimensions, whatever the number of rows.
    """
    count = vectors.count()
    sums = _summed(vectors.select("vector"), lambda c: as_matrix(c, width).astype(object).sum(axis=0) if len(c) else 0, width)
    centre = Whitening(count, tuple(sums), np.empty((width, 0)), np.empty(0), 0.0)
    pairs = list(combinations_with_replacement(range(width), 2))

    def of_pairs(column: pa.Array) -> np.ndarray:
        rows = centre.centred(as_matrix(column, width))
        total = np.zeros(len(pairs), object)
        for at in range(0, len(rows), ROWS):
            part = rows[at : at + ROWS]
            # The sum of a dimension with itself is doubled: four times its variance.
            total += np.concatenate([squares(part[:, i:] + part[:, i : i + 1], 0) for i in range(width)])
        return total

    found = dict(zip(pairs, _summed(vectors.select("vector"), of_pairs, len(pairs))))
    covariance = np.empty((width, width))
    for i, j in pairs:
        twice = found[i, j] - (found[i, i] + found[j, j]) // 4 if i != j else found[i, i] // 2
        # Whole numbers of any length divide with a single rounding.
        covariance[i, j] = covariance[j, i] = twice / (2 * count**3) if count else 0.0
    variances, axes = np.linalg.eigh(covariance)
    return Whitening(count, tuple(sums), axes[:, ::-1], variances[::-1], float(np.trace(covariance)))


def project(df: DataFrame, fitted: Whitening, components: int) -> DataFrame:
    """Add ``deviation`` and ``whitened`` to rows with a column ``vector``.

    ``deviation`` is the exact sum of ``(count * x - sums)`` squared, a
    ``decimal(38,0)``. ``whitened`` has one number per component, null for
    components along which the fit vectors do not vary.
    """
    axes, variances = fitted.axes[:, :components], fitted.variances[:components]
    varies = variances > NOTHING * fitted.total
    scaled = np.where(varies, axes / np.sqrt(np.where(varies, variances, 1.0)), 0.0)
    rest = [c for c in df.columns if c != "vector"]

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = fitted.centred(as_matrix(batch.column("vector"), len(fitted.sums)))
            deviation = pa.array([Decimal(int(v)) for v in squares(rows, 1)], EXACT_SUM)
            values = (rows.astype(np.float64) / max(fitted.count, 1)) @ scaled
            flat = pa.array(values.ravel(), mask=np.tile(~varies, len(rows)))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1, dtype=np.int32) * len(varies)), flat)
            yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in rest], deviation, lists], names=[*rest, "deviation", "whitened"])

    kept = StructType([*df.select(*rest).schema, *StructType.fromDDL("deviation decimal(38,0), whitened array<double>")])
    return df.select(*rest, "vector").mapInArrow(projected, kept)


def identity_error(whitened: DataFrame, components: int) -> float | None:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity.

    Components that are null everywhere are left out; null if none is left.
    """
    pairs = list(combinations_with_replacement(range(components), 2))
    entries = [F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j))) - float(i == j) for i, j in pairs]
    return whitened.agg(F.greatest(F.lit(None).cast("double"), *map(F.abs, entries)).alias("error")).first()["error"]


def whiten(vectors: DataFrame, components: int, scale: float, id_column: str, vector_column: str) -> DataFrame:
    """One row per vector and component: its place on the principal axes, at unit variance.

    Components ``x`` of a vector first become ``floor(scale * x)``. Every
    distinct vector then counts once in the fit, so copies don't shift it.
    Result: the id, ``component`` from 1 by falling variance, ``n`` (vectors in
    the fit), ``deviation``, ``whitened``, ``explained`` (the component's share
    of all variance) and ``identity_error`` (see the functions above).

    Rows whose vector or a component is null or not finite are left out,
    shorter vectors count as if filled up with zeros, and repeated rows stay.
    With fewer dimensions than ``components`` there are fewer rows per vector.
    Other columns are ignored, and an empty table gives an empty one.
    """
    x: Column = quantized(F.col(vector_column), scale)
    valid = cut_lineage(vectors.select(F.col(id_column), x.alias("vector")).filter("vector is not null"))
    distinct = cut_lineage(valid.select("vector").distinct())
    width = longest(distinct)
    components = min(components, width)
    fitted = fit(distinct, width)
    error = identity_error(project(distinct, fitted, components), components) if components else None
    explained = F.array(*[F.lit(float(v / fitted.total) if fitted.total else None).cast("double") for v in fitted.variances[:components]]).cast("array<double>")
    placed = project(valid, fitted, components).select(id_column, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return placed.select(
        id_column,
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(error).cast("double").alias("identity_error"),
    )
