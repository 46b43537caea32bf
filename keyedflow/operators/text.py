"""Tokenising comma-separated text and counting tokens.

Tokens follow Java's ``split(",")``: trailing empty tokens are dropped, other
empty tokens kept, no trimming, case folding or Unicode normalisation. Counting
is a grouped count, which Spark pre-aggregates in every map task, so frequent
tokens cost one partial count per task rather than one shuffled row each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.fields import split_fields


def tokens(df: DataFrame, line: str | Column = "line", word: str = "word") -> DataFrame:
    """One row per token occurrence of ``line`` (other columns kept)."""
    line = F.col(line) if isinstance(line, str) else line
    return df.withColumn(word, F.explode(split_fields(line)))


def word_count(df: DataFrame, line: str = "line", word: str = "word") -> DataFrame:
    """One row per distinct token with its number of occurrences (``count``)."""
    return tokens(df.select(line), line, word).groupBy(word).agg(F.count(F.lit(1)).alias("count"))


def distinct_words(df: DataFrame, line: str = "line", word: str = "word") -> DataFrame:
    """One row per distinct token."""
    return tokens(df.select(line), line, word).select(word).distinct()


def _tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per-partition tokeniser: the split rule is prepared once, then applied to whole Arrow batches."""
    separator = ","
    for batch in batches:
        lines = batch.column("line")
        ids = batch.column("line_id")
        trimmed = pc.utf8_rtrim(lines, characters=separator)
        parts = pc.split_pattern(trimmed, pattern=separator)
        # A line made only of separators has no tokens; an empty line has one empty token.
        only_separators = pc.and_(pc.equal(trimmed, ""), pc.not_equal(lines, ""))
        flat = pc.list_flatten(parts)
        parent = pc.list_parent_indices(parts).to_numpy()
        offsets = parts.offsets.to_numpy()
        position = np.arange(len(parent), dtype=np.int64) - offsets[parent] + 1
        keep = ~only_separators.to_numpy(zero_copy_only=False)[parent]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(ids.to_numpy()[parent][keep], type=pa.int64()),
                pa.array(position[keep].astype(np.int32), type=pa.int32()),
                flat.filter(pa.array(keep)),
            ],
            names=["line_id", "position", "word"],
        )


def line_tokens(df: DataFrame) -> DataFrame:
    """Tokenise ``line`` partition by partition: one row per token with ``line_id`` and 1-based ``position``."""
    return df.select("line_id", "line").mapInArrow(
        _tokenise_batches, "line_id long, position int, word string"
    )
