"""Placing records on weighted shards by rendezvous hashing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.staging import staged

# Each shard numbers its records in this many slices.
SLICES = 256


def rendezvous_shard(key: Column | str, weights: Sequence[float]) -> Column:
    """The shard, from 0, that ``key`` belongs to when shard ``i`` has ``weights[i]``.

    Every shard draws a number from a hash of the key and its own number, and
    the lowest exponential draw wins; a shard wins in proportion to its
    weight. A further shard only takes keys for itself, and a removed one only
    gives up its own. A null key is a key like any other; shards of weight 0
    get nothing.
    """
    if not any(w > 0 for w in weights) or any(w < 0 for w in weights):
        raise ValueError("shard weights must not be negative, and one must be above 0")
    shards = F.array(*(F.struct(F.lit(i).alias("shard"), F.lit(float(w)).alias("weight"))
                       for i, w in enumerate(weights) if w > 0))

    def draw(shard: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, shard["shard"]), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.log(uniform) / shard["weight"]).alias("draw"), shard["shard"].alias("shard"))

    return F.array_min(F.transform(shards, draw))["shard"]


def place(rows: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """Add ``shard`` and ``slot``, a number within the shard that is gapless from 0.

    ``key`` should tell rows apart; rows that repeat a key go to one shard and
    are numbered in any order. Shards are numbered in slices, each starting
    after the total of the slices before it, so no task numbers a whole shard.
    """
    placed = staged(rows.withColumn("shard", rendezvous_shard(key, weights))
                    .withColumn("slice", F.pmod(F.xxhash64(key), F.lit(SLICES))), "shards")
    before = Window.partitionBy("shard").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "slice").count() \
        .select("shard", "slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    # At most SLICES rows per shard.
    numbered = placed.withColumn("slot", F.row_number().over(Window.partitionBy("shard", "slice").orderBy(key)) - 1)
    return numbered.join(F.broadcast(starts), ["shard", "slice"]) \
        .select(*rows.columns, "shard", (F.col("start") + F.col("slot")).alias("slot"))
