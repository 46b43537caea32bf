"""Finding stretches of text in which a group of words repeats over and over.

Broken scrapers and generators write the same few words, lines or pages again
and again. Such a run has a period: words that many places apart are equal.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A run has at least so many words and so many periods.
LEAST_WORDS = 24
LEAST_PERIODS = 3
# Beyond so many places of the rarest word, every period is tried instead of the distances between them.
FEW_PLACES = 256

FOUND = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("runs", T.ArrayType(T.StructType([
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()), T.StructField("period", T.LongType()),
    ]))),
    T.StructField("collapsed", T.StringType()),
])


def _pieces(start: int, end: int, cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    """The stretches between ``cuts`` that are long enough for a run."""
    edges = np.concatenate(([start - 1], cuts, [end]))
    for i in np.flatnonzero(np.diff(edges) > LEAST_WORDS):
        yield int(edges[i]) + 1, int(edges[i + 1])


def _repeats(words: np.ndarray, period: int, least: int) -> Iterator[tuple[int, int]]:
    """Longest stretches of at least ``least`` words that repeat after ``period`` words."""
    differ = words[:-period] != words[period:]
    if len(differ) - np.count_nonzero(differ) < least - period:
        return
    edges = np.concatenate(([-1], np.flatnonzero(differ), [len(differ)]))
    for i in np.flatnonzero(np.diff(edges) > least - period):
        yield int(edges[i]) + 1, int(edges[i + 1]) + period


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs in a sequence of word numbers, as ``(start, length, period)`` in order.

    Every word of a run occurs in it three times or more. So words that are
    rarer within a segment cut it, which makes others rare in the smaller
    segments, and so on. In a segment that stays, a run that holds the rarest
    word repeats after a distance between two of its places; only these
    periods are compared. Then the rarest word cuts the segment, too.
    """
    found: dict[tuple[int, int], int] = {}
    todo = [(0, len(words))] if len(words) >= LEAST_WORDS else []
    while todo:
        start, end = todo.pop()
        segment = words[start:end]
        _, numbers, counts = np.unique(segment, return_inverse=True, return_counts=True)
        rare = counts[numbers] < LEAST_PERIODS
        if rare.any():
            todo.extend(_pieces(start, end, start + np.flatnonzero(rare)))
            continue
        places = np.flatnonzero(numbers == counts.argmin())
        longest = len(segment) // LEAST_PERIODS
        if len(places) <= FEW_PLACES:
            periods = np.unique(np.subtract.outer(places, places))
            periods = periods[(periods > 0) & (periods <= longest)].tolist()
        else:
            periods = range(1, longest + 1)
        main = (0, 0, 0)
        for period in periods:
            least = max(LEAST_WORDS, LEAST_PERIODS * period)
            # Two runs share fewer words than their periods together, so next to a long run there may be no room.
            first, last, shorter = main
            if last - first >= period + shorter and max(first, len(segment) - last) + period + shorter <= least:
                continue
            for left, right in _repeats(segment, period, least):
                if right - left > main[1] - main[0]:
                    main = left, right, period
                left, right = left + start, right + start
                # A stretch that goes on beyond the segment was found whole before.
                grows = (left and words[left - 1] == words[left - 1 + period]) or \
                    (right < len(words) and words[right] == words[right - period])
                if not grows:
                    found[left, right] = min(period, found.get((left, right), period))
        todo.extend(_pieces(start, end, start + places))
    return sorted((left, right - left, period) for (left, right), period in found.items())


def collapse(text: bytes) -> tuple[int, list[tuple[int, int, int]], bytes]:
    """Number of words, runs, and the text with only the first period of each run, words joined by one space."""
    words = text.split()
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int32))
    if runs:
        keep = np.ones(len(words), bool)
        for start, length, period in runs:
            keep[start + period:start + length] = False
        kept = [words[i] for i in np.flatnonzero(keep)]
    return len(words), runs, b" ".join(kept if runs else words)


def periodic_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the periodic runs of every text, and collapse each to its first period.

    Adds one column ``found`` with ``n_words``, ``runs`` (``start, length,
    period`` in words, by start) and ``collapsed``, the words that stay, joined
    by one space. It replaces a column of that name; the others are kept.

    Words are separated by ASCII white space. A run is a longest possible
    stretch of at least 24 words and three periods, with its smallest period;
    runs may overlap. A null or empty text has no words, no runs and an empty
    ``collapsed``. Rows are looked at one by one where they are read.
    """
    @F.arrow_udf(FOUND)
    def found(texts: pa.Array) -> pa.Array:
        results = [collapse(value or b"") for value in texts.to_pylist()]
        return pa.array([
            {"n_words": n, "runs": [{"start": s, "length": ln, "period": p} for s, ln, p in runs], "collapsed": kept.decode()}
            for n, runs, kept in results
        ], pa.struct([("n_words", pa.int64()), ("runs", pa.list_(pa.struct(
            [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))), ("collapsed", pa.string())]))

    return docs.withColumn("found", found(F.col(text).cast("binary")))
