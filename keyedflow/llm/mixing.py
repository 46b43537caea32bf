"""Mixing sources to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyedflow.llm.staging import staged

MAX_REPEATS = 3
WEIGHTS = (1, 2, 3)
# Documents of one source and size class are counted in this many slices, so that many copies of one spread out.
SLICES = 256


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Share the total size of all sources between them by weight.

    ``sizes`` has one row per source: ``source, source_size``. Sources take the
    weights in turn, in code point order, a null source last. No target passes
    ``max_repeats`` times its source's size; what it would have had beyond
    that goes to the other sources by weight. Adds ``target`` (double).
    """
    everything = Window.partitionBy()
    place = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1)
    limit = F.col("source_size") * max_repeats
    shares = sizes.withColumn("weight", weight.cast("double")).withColumn("limit", limit.cast("double"))
    # In order of limit per weight, the level rises while limits hold and falls after: its peak is the common level.
    before = everything.orderBy(F.col("limit") / F.col("weight"), F.col("source")).rowsBetween(
        Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    return shares.withColumn("level", left / open_weight) \
        .withColumn("target", F.least("limit", F.col("weight") * F.max("level").over(everything))) \
        .select("source", "source_size", "target")


def systematic_copies(rows: DataFrame, group: str, order: list[str], expected: str, seed: int = 0) -> DataFrame:
    """Add ``copies``: how often systematic sampling takes each row.

    ``expected`` is a decimal column, the row's expected copies. Within its
    group, in the order of the columns ``order``, the expected copies are added
    up from one random offset, and a row is taken once for every whole number
    that its own part of the sum crosses. So a row gets its expected copies
    rounded down or up, and a group's total misses its own by less than one.

    The sum runs over slices of a group, which get the totals of the slices
    before them; ``order[0]`` and a hash of the other columns make the slices.
    """
    first, *rest = order
    parts = [group, first, "slice"]
    sliced = rows.withColumn("slice", F.pmod(F.xxhash64(*rest), F.lit(SLICES)))
    running = Window.partitionBy(*parts).orderBy(*rest).rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy(group).orderBy(first, "slice").rowsBetween(Window.unboundedPreceding, -1)
    totals = sliced.groupBy(*parts).agg(F.sum(expected).alias("total"))
    carried = totals.select(*(F.col(c).alias(f"{c}_of") for c in parts),
                            F.coalesce(F.sum("total").over(before), F.lit(0)).alias("carry"))
    offset = (F.pmod(F.xxhash64(group, F.lit(seed)), F.lit(1_000_000)) / 1_000_000).cast("decimal(7,6)")
    summed = sliced.withColumn("sum", F.sum(expected).over(running))
    joined = summed.join(carried, [F.col(c).eqNullSafe(F.col(f"{c}_of")) for c in parts])
    upto = F.col("sum") + F.col("carry") + offset
    return joined.withColumn("copies", (F.floor(upto) - F.floor(upto - F.col(expected))).cast("bigint")) \
        .select(*rows.columns, "copies")


def mix(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_repeats: int = MAX_REPEATS, seed: int = 0,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """How often a mix of all sources takes each document.

    Takes ``doc_id, text, source``. Returns ``doc_id, size, source_size,
    target, copies``; sizes and targets are in words. Documents of a source
    are sampled in order of size, so the words taken come near the target.
    Documents without words are taken at their source's rate; a source
    without words has target 0 and is not taken. Rows that repeat a doc_id
    are sampled on their own; runs with one seed agree. The columns
    ``carried`` are returned too, so that such rows can be told apart.
    """
    sizes = staged(docs.select("doc_id", *carried, "source", word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_repeats)
    targets = targets.withColumnRenamed("source", "source_of").withColumn(
        "expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        .cast("decimal(18,15)"))
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("source_of"))).drop("source_of")
    # Sizes within about 4% are one class.
    rated = rated.withColumn("class", F.floor(F.log(F.col("size") + 1.0) * 25))
    return systematic_copies(rated, "source", ["class", "size", "doc_id"], "expected", seed) \
        .select("doc_id", *carried, "size", "source_size", "target", "copies")
