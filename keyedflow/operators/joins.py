"""Joins: outer joins with a text filler, and latest-entry lookups.

Outer joins mark whether the other side matched before filling, so a matched
row whose value is null keeps its null and only a missing row gets the filler.
A lookup keeps the latest entry per key before joining, so duplicate lookup
keys never multiply rows; Spark ships it to every task when its size in bytes
allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MATCHED = "_kf_matched"


def join_filled(
    kept: DataFrame,
    other: DataFrame,
    on: Sequence[str],
    fill: dict[str, str],
    how: str = "left",
) -> DataFrame:
    """Outer join keeping every row of ``kept``; ``other``'s columns in ``fill`` get the filler text when unmatched.

    ``how`` is ``left`` (``kept`` is the left side) or ``right`` (``kept`` is
    the right side); the result keeps all of ``kept``'s rows either way.
    """
    marked = other.withColumn(MATCHED, F.lit(True))
    if how == "left":
        joined = kept.join(marked, list(on), "left")
    elif how == "right":
        joined = marked.join(kept, list(on), "right")
    else:
        raise ValueError("how must be 'left' or 'right'")
    missing = F.col(MATCHED).isNull()
    return joined.withColumns(
        {c: F.when(missing, F.lit(text)).otherwise(F.col(c)) for c, text in fill.items()}
    ).drop(MATCHED)


def latest_per_key(entries: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """One row per ``key`` (null is a key of its own): the values of the entry with the greatest ``order``."""
    latest = entries.groupBy(key).agg(
        F.max_by(F.struct(F.col(order), *[F.col(v) for v in values]), F.col(order)).alias("_kf_latest")
    )
    return latest.select(key, *[F.col(f"_kf_latest.{c}").alias(c) for c in [order, *values]])


def lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to a one-row-per-key ``table`` on ``key`` with null-safe equality."""
    right = table.withColumnRenamed(key, "_kf_key")
    cond: Column = df[key].eqNullSafe(right["_kf_key"])
    return df.join(right, cond, "left").drop("_kf_key")
