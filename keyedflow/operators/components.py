"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.sources.tables import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """Name every linked id after the smallest id it can reach: ``id, component``.

    ``links`` has bigint columns ``a`` and ``b``. In each round the ids point
    their neighbours at the smallest id known so far, first the larger
    neighbours and then the smaller ones, until every id points at its group's
    smallest. Ids with many links only meet in minimum aggregates.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    before = None
    while (now := edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()) != before:
        before = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # Larger neighbours of an id point at the smallest of its neighbours and itself.
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        down = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        # Then so do its smaller ones, and the id itself.
        lowest = down.groupBy("a").agg(F.min("b").alias("low"))
        beside = down.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = stored(beside.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "links")
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
