"""Arbitrary per-key logic over each key's rows in order, with private state (batch form).

A *step* is a function ``step(state, rows) -> (state, out)``: ``state`` is the
key's state (``None`` before its first row, or after the step cleared it),
``rows`` is a pandas DataFrame of the key's next rows in order, and ``out`` is
a pandas DataFrame of the rows to emit (any number, any columns of the output
schema). The same step drives the stream form in ``keyedflow.streaming.keyed``,
so a batch run and a streaming run of one step give the same rows.

The batch form hash-places rows by key and sorts each partition by key and
order; ``mapInPandas`` then walks the sorted partition in Arrow batches and
carries one key's state at a time. Memory stays bounded by one batch plus one
state, however many rows a key has.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

Step = Callable[[Any, pd.DataFrame], tuple[Any, pd.DataFrame]]


def keyed_process(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    step: Step,
    output_schema: T.StructType | str,
    partitions: int | None = None,
) -> DataFrame:
    """Run ``step`` over each key's rows in ``order`` and return the rows it emits."""
    placed = df.repartition(partitions, key) if partitions else df.repartition(key)
    ordered = placed.sortWithinPartitions(key, *order)
    schema = output_schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current_key = _NO_KEY
        state = None
        for pdf in batches:
            if pdf.empty:
                continue
            keys = pdf[key].to_numpy()
            # Rows are sorted by key, so each key is one contiguous slice of the batch.
            starts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(starts[:-1], starts[1:]):
                k = keys[a]
                if k != current_key:
                    current_key, state = k, None
                state, out = step(state, pdf.iloc[a:b].reset_index(drop=True))
                if out is not None and len(out):
                    yield out

    return ordered.mapInPandas(run, schema)


_NO_KEY = object()


def new_maximum_step(state: Any, rows: pd.DataFrame) -> tuple[Any, pd.DataFrame]:
    """Emit each row whose ``value`` is strictly greater than every earlier value of its key."""
    values = rows["value"].to_numpy(dtype="int64")
    best = None if state is None else state["max"]
    running = np.maximum.accumulate(values)
    keep = np.empty(len(values), dtype=bool)
    keep[0] = best is None or values[0] > best
    keep[1:] = values[1:] > running[:-1]
    if best is not None:
        keep &= values > best
        best = max(best, int(running[-1]))
    else:
        best = int(running[-1])
    return {"max": best}, rows.loc[keep, ["line_id", "key", "value"]]
