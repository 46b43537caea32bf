"""Connected components and links inside buckets, without gathering any group."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyedflow.llm.staging import staged
from keyedflow.operators.components import linked_groups as connected_components


def bucket_spokes(members: DataFrame) -> DataFrame:
    """Compare every member of a bucket with its smallest id.

    ``members`` has bigint columns ``bucket`` and ``id``. Returns ``bucket,
    head, id``; buckets with one id give nothing.
    """
    heads = members.groupBy("bucket").agg(F.min("id").alias("head"), F.max("id").alias("last")).where("head < last")
    return staged(members.join(heads.drop("last").hint("shuffle_hash"), "bucket").where("id <> head")
                  .select("bucket", "head", "id").distinct(), "buckets")


def bucket_components(
    spokes: DataFrame, verify: Callable[[DataFrame], DataFrame], close_pairs: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Components of the verified links between ids that share a bucket.

    Takes the result of ``bucket_spokes``. ``verify`` takes pairs ``a, b`` and
    returns those that are links. Returns ``id, component``.

    Where comparing every member with its bucket's smallest id joins them all,
    no other pair can change the result. The members of the other buckets go
    to ``close_pairs`` as ``id, component``; it returns pairs from different
    components, without leaving out a link. So a bucket of many copies costs
    one pair each.
    """
    links = staged(verify(spokes.select(F.col("head").alias("a"), F.col("id").alias("b")).distinct()), "links")
    found = staged(connected_components(links), "components")
    inside = spokes.select("bucket", "id").unionByName(spokes.select("bucket", F.col("head").alias("id")).distinct())
    inside = inside.join(found, "id", "left").withColumn("component", F.coalesce("component", "id"))
    mixed = inside.groupBy("bucket").agg(F.min("component").alias("lo"), F.max("component").alias("hi")) \
        .where("lo < hi").select("bucket")
    rest = staged(inside.join(mixed, "bucket", "left_semi").select("id", "component").distinct(), "mixed")
    more = staged(verify(close_pairs(rest)), "links")
    if more.isEmpty():
        return found
    return connected_components(links.unionByName(more))
