"""Arbitrary per-key logic over a stream's rows in order, with state kept across micro-batches.

``keyed_stream`` runs a step function (see ``keyedflow.operators.keyed``) with
``applyInPandasWithState``. Within a micro-batch a key's rows may arrive in
several pandas chunks and in any order, so the chunks are concatenated and
sorted by the order columns before the step runs. The step's state is kept as
JSON text in the state store, which keeps 64-bit integers exact; it survives
restarts through the query's checkpoint. Stream output equals the batch output
of the same step (``keyedflow.operators.keyed.keyed_process``) whenever
micro-batches respect the order within each key.

The built-in keyed jobs do not need user code and keep their carry in a table
instead (``keyedflow.streaming.carried``), which splits hot keys.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyedflow.operators.keyed import Step

STATE_SCHEMA = T.StructType([T.StructField("state", T.StringType(), True)])


def keyed_stream(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    step: Step,
    output_schema: T.StructType | str,
) -> DataFrame:
    """Run ``step`` over each key's rows in ``order`` across micro-batches, with state in the state store."""
    order = list(order)

    def run(key_value: tuple, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(chunks), ignore_index=True)
        rows = rows.sort_values(order, kind="stable").reset_index(drop=True)
        current = json.loads(state.get[0]) if state.exists else None
        new_state, out = step(current, rows)
        if new_state is None:
            if state.exists:
                state.remove()
        else:
            state.update((json.dumps(new_state),))
        if out is not None and len(out):
            yield out

    return df.groupBy(key).applyInPandasWithState(
        run, output_schema, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout
    )
