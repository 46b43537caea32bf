"""Buffered writes in groups of exactly N rows per lane (batch form).

Rows of a lane are numbered in order with the balanced ordered scan, so a lane
holding most rows (or the single lane of a one-lane sink) is still numbered by
many tasks. Consecutive rows 1..N form group 1, N+1..2N group 2, and so on;
grouping by ``(lane, group_no)`` then only ever gathers N rows. A last partial
group is held back (it stays in the buffer) unless ``flush_remainder`` is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.operators.ordered import positions


def full_groups(
    df: DataFrame,
    order: Sequence[str],
    bucket: Column,
    size: int,
    lanes: Sequence[str] = (),
    flush_remainder: bool = False,
) -> DataFrame:
    """One row per group of ``size`` consecutive rows of a lane: ``group_no`` and ``rows`` in order."""
    lanes = list(lanes)
    numbered = positions(df, lanes, order, bucket, name="_kf_pos")
    payload = [c for c in df.columns if c not in lanes]
    grouped = numbered.withColumn("group_no", F.expr(f"(_kf_pos - 1) div {int(size)} + 1")).groupBy(
        *lanes, "group_no"
    ).agg(F.sort_array(F.collect_list(F.struct("_kf_pos", *payload))).alias("rows"))
    if not flush_remainder:
        grouped = grouped.where(F.size("rows") == size)
    return grouped.withColumn("rows", F.transform("rows", lambda r: r.dropFields("_kf_pos")))
