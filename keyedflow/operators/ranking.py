"""First-N and top-N, globally and per key.

Global first-N is an ordered limit, which Spark plans as a per-partition top-N
followed by a merge of N rows per partition. Per-key first-N uses
``row_number`` filtered to N, which Spark plans with a window group limit on
both sides of the shuffle, so a hot key sends at most N rows per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_n(df: DataFrame, n: int, order: Sequence[Column | str]) -> DataFrame:
    """The ``n`` rows that come first in ``order`` (a global top-N)."""
    return df.orderBy(*order).limit(n)


def group_first_n(
    df: DataFrame,
    keys: Sequence[str],
    n: int,
    order: Sequence[Column | str],
    rank: str = "rank",
) -> DataFrame:
    """The first ``n`` rows of each key in ``order``, numbered 1..n in column ``rank``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def ranked_top_n(df: DataFrame, n: int, order: Sequence[Column | str], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order`` numbered 1..n; the window only sees the ``n`` limited rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
