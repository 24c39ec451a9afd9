"""Ordered per-key folds for state that depends on every earlier row.

Trade settlement and change requests are sequential: whether a row is accepted
depends on the state left by the rows before it. Such a fold cannot be written
as running sums, so the rows are shuffled by key, sorted inside each partition,
and folded by ``mapInPandas`` in Arrow batches. State is carried across batches
and reset at each new key, so memory grows with one key's state (an account's
open positions), never with its number of rows, and no group is gathered whole.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


class KeyFold:
    """One key's fold: created from the key's first row, then fed every row in order."""

    def step(self, row: dict) -> dict | None:
        raise NotImplementedError


def _clean(value):
    # Arrow hands nullable integers to pandas as floats with NaN for NULL.
    if isinstance(value, float) and value != value:
        return None
    return value


def ordered_fold(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    start: Callable[[dict], KeyFold],
    schema: str,
) -> DataFrame:
    """Fold ``df`` per ``keys`` in ``order`` with one ``KeyFold`` per key; one output row per input row.

    A step that returns None gives no row. ``schema`` is a DDL string of flat columns.
    """
    names = [field.strip().split(" ", 1)[0] for field in re.split(r",(?![^()]*\))", schema)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            out = []
            columns = list(pdf.columns)
            for values in pdf.itertuples(index=False, name=None):
                row = {c: _clean(v) for c, v in zip(columns, values)}
                key = tuple(row[k] for k in keys)
                if key != current:
                    current, state = key, start(row)
                out.append(state.step(row))
            yield pd.DataFrame([row for row in out if row is not None], columns=names)

    return df.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
