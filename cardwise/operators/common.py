"""Small helpers shared by operators."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_constants(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of ``one_row``, a one-row aggregate, to every row of ``df``.

    The aggregate runs once as a scalar subquery and its values enter the
    plan of ``df`` as constants: no join, and ``df`` is not moved.
    """
    names = one_row.columns
    packed = one_row.select(F.struct(*names).alias("_constants")).scalar()
    return df.select(*df.columns, packed.alias("_constants")).select(
        *df.columns, *[F.col("_constants").getField(c).alias(c) for c in names]
    )


def share(num, den):
    """``num / den`` as a double, null when ``den`` is 0 or null (ANSI-safe)."""
    return F.try_divide(num.cast("double"), den.cast("double"))
