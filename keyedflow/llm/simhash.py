"""Near-copies by SimHash: fingerprints within a few bits, and the groups they form."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_intdigest

from keyedflow.llm.components import connected_components
from keyedflow.llm.staging import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
# Shingles whose bits are counted at once, which bounds the memory a long text takes.
BLOCK = 1 << 16
# The lower bit of each two-bit segment.
LOW = 0x5555555555555555


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number.

    Letters A-Z count as lower case and words end at ASCII white space. A bit
    is set if it is set in over half of the word shingles' hashes. A text with
    fewer words than a shingle is one shingle; one without words gives 0.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    if len(tokens) < words:
        tokens = [b" ".join(tokens)]
        words = 1
    total = len(tokens) - words + 1
    shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    hashes = np.fromiter(map(partial(xxh64_intdigest, seed=42), shingles), "<u8", total)
    ones = np.zeros(64, np.int64)
    for start in range(0, total, BLOCK):
        part = hashes[start:start + BLOCK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Return ``doc_id, fingerprint`` (bigint) of every document; a null text counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [fingerprint(t or b"", words) for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    schema = T.StructType([docs.schema["doc_id"], T.StructField("fingerprint", T.LongType())])
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def segment_counts(bits: Column) -> Column:
    """Set bits of each two-bit segment, packed as 32 two-bit numbers."""
    high = F.shiftrightunsigned(bits, 1)
    return F.shiftleft(high.bitwiseAND(bits).bitwiseAND(F.lit(LOW)), 1).bitwiseOR(
        high.bitwiseXOR(bits).bitwiseAND(F.lit(LOW)))


# Packed counts one step away: 0 to 1 and back flips a segment's lower bit, 1 to 2 and back flips both.
ONE_STEP = """concat(array(cell),
    transform(filter(sequence(0, 62, 2), s -> (shiftrightunsigned(cell, s) & 2) = 0), s -> cell ^ shiftleft(1L, s)),
    transform(filter(sequence(0, 62, 2), s -> (shiftrightunsigned(cell, s) & 3) > 0), s -> cell ^ shiftleft(3L, s)))"""


def near_pairs(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs of different fingerprints that differ in at most ``max_bits`` bits.

    ``prints`` has ``id`` and ``fingerprint``, each fingerprint once. Returns
    ``a, b``, the ids of a pair, once.

    Fingerprints become points of set-bit counts per segment. The Manhattan
    distance of two points is never above the number of differing bits, so
    near fingerprints are near points. Every fingerprint enters the grid cells
    within half the distance of its point; two near ones meet in a cell, where
    their bits are compared exactly.
    """
    points = prints.withColumn("cell", segment_counts(F.col("fingerprint")))
    for _ in range((max_bits + 1) // 2):
        points = points.withColumn("cell", F.explode(F.expr(ONE_STEP)))
    if max_bits > 2:
        points = points.distinct()
    left = points.select("cell", F.col("id").alias("a"), F.col("fingerprint").alias("x"))
    right = points.select("cell", F.col("id").alias("b"), F.col("fingerprint").alias("y"))
    # Spark takes the cells for as small as the fingerprints, and would broadcast them through the driver.
    return left.join(right.hint("merge"), "cell").where("x < y").where(F.bit_count(F.expr("x ^ y")) <= max_bits) \
        .select("a", "b").distinct()


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Group documents whose fingerprints link, directly or through others.

    Takes ``doc_id`` (bigint) and ``text``; other columns are ignored. Returns
    ``doc_id, fingerprint, component_id``, where the component is named by its
    smallest doc_id. Equal fingerprints always share a component, also those
    of texts without words. Rows that repeat a doc_id give repeated rows.
    """
    prints = staged(fingerprints(docs, words), "fingerprints")
    classes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "fingerprint-classes")
    found = connected_components(near_pairs(classes.where("id is not null"), max_bits))
    named = classes.join(found, "id", "left") \
        .select("fingerprint", F.coalesce("component", "id").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
