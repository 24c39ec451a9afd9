"""One-row results used as constants in other plans.

Totals, maxima, bounds and single picked rows are one-row frames. Instead of
joining them to every row, they enter a plan as scalar subqueries: Spark runs
each once as its own small job and inlines the value, so the large side is
neither shuffled nor joined. An empty frame gives NULLs; a frame with more
than one row fails the query rather than multiplying rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def scalar_columns(one_row: DataFrame) -> list[Column]:
    """The columns of a frame of at most one row, as constant columns under their own names."""
    names = one_row.columns
    if len(names) == 1:
        return [one_row.scalar().alias(names[0])]
    packed = one_row.select(F.struct(*names).alias("_row")).scalar()
    return [packed.getField(n).alias(n) for n in names]


def with_scalars(df: DataFrame, *one_rows: DataFrame) -> DataFrame:
    """``df`` with the columns of each one-row frame appended to every row."""
    return df.select("*", *[c for one in one_rows for c in scalar_columns(one)])
