"""The exact middle value of each key, without gathering or sorting a key's values."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.sources.tables import stored

# Bins that a range of values is cut into; the most rows of a key that one task looks at.
BINS = 4096


def exact_middles(rows: DataFrame, key: str, value: str) -> DataFrame:
    """Return ``key``, ``count`` and ``middle`` for each key with values.

    The middle of n values is the one at place (n + 1) / 2, rounded down, in
    ascending order, repeats included. ``value`` is a whole number of at most
    20 digits; ``middle`` is a decimal. Null keys and values are left out.

    Equal values are counted first. The counts are then added up by magnitude,
    which tells the range that holds a key's middle. That range is cut into
    bins of equal width, the bin with the middle becomes the range, and so on
    until only one value is left: mostly after two steps, at the latest after
    seven. Outliers make no difference. No task holds or sorts a key's values.
    """
    number = F.col(value).cast("decimal(21,0)")
    counted = stored(rows.where(F.col(key).isNotNull() & F.col(value).isNotNull())
                     .groupBy(key, number.alias("v")).agg(F.count("*").alias("n")), "value_counts")
    sizes = counted.groupBy(key).agg(F.sum("n").alias("count"))
    magnitude = F.signum(F.col("v").cast("double")) * F.floor(F.log2(F.abs(F.col("v").cast("double")) + 1))
    ranges = counted.join(sizes.select(key, F.expr("(count + 1) div 2").alias("place")).hint("shuffle_hash"), key) \
        .withColumn("bin", magnitude)
    upto = F.sum("n").over(Window.partitionBy(key).orderBy("bin"))
    while True:
        bins = ranges.groupBy(key, "place", "bin").agg(F.sum("n").alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        found = stored(bins.withColumn("upto", upto).where("upto >= place and upto - n < place").select(
            key, (F.col("place") - F.col("upto") + F.col("n")).alias("place"), "low", "high"), "middle_ranges")
        if found.where("low < high").isEmpty():
            return sizes.join(found.select(key, F.col("low").alias("middle")), key)
        ranges = counted.join(found.hint("shuffle_hash"), key).where("v between low and high") \
            .withColumn("bin", F.expr(f"(v - low) div ((high - low) div {BINS} + 1)").cast("double"))
