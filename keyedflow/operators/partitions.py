"""Data placement: hash and range partitioning, sorted partitions, replication.

These report where each row went (``spark_partition_id``) so the placement can
be checked: hash placement keeps a key in one partition, range placement keeps
keys in contiguous, ordered ranges. Repartitioning with an explicit count is
never coalesced by adaptive execution, so the count asked for is the count used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# monotonically_increasing_id starts each partition at its id times 2 ** 33.
_PARTITION_STEP = 1 << 33


def hash_partitions(df: DataFrame, keys: Sequence[str], n: int | None = None, part: str = "part") -> DataFrame:
    """Place rows by hash of ``keys`` and report each row's partition id."""
    placed = df.repartition(n, *keys) if n else df.repartition(*keys)
    return placed.withColumn(part, F.spark_partition_id())


def range_partitions(df: DataFrame, keys: Sequence[str], n: int = 2, part: str = "part") -> DataFrame:
    """Split rows into ``n`` contiguous ranges of ``keys`` and report each row's partition id."""
    return df.repartitionByRange(n, *keys).withColumn(part, F.spark_partition_id())


def sorted_partitions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    n: int | None = None,
    part: str = "part",
    position: str = "position",
) -> DataFrame:
    """Hash-place rows by ``keys``, sort each partition by ``order`` and keep every row.

    Adds the partition id and the row's 1-based position within its sorted
    partition, read from the physical order after the sort.
    """
    placed = df.repartition(n, *keys) if n else df.repartition(*keys)
    ordered = placed.sortWithinPartitions(*order)
    index = F.monotonically_increasing_id() - F.spark_partition_id() * F.lit(_PARTITION_STEP)
    return ordered.withColumns({part: F.spark_partition_id(), position: index + F.lit(1)})


def replicate(df: DataFrame, copies: int, replica: str = "replica") -> DataFrame:
    """Send every row to each of ``copies`` consumers: one row per consumer, numbered from 0."""
    return df.withColumn(replica, F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
