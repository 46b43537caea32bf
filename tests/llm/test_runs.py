"""Periodic runs against a plain search of every period and place."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from keyedflow.llm.runs import find_runs, periodic_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """Every stretch that repeats, longest first per period; smaller periods come first and win."""
    found = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(24, 3 * period):
                found.setdefault((start, end), period)
            start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_runs_equal_a_plain_search():
    rng = random.Random(4)
    for case in range(300):
        words = []
        while len(words) < rng.choice([0, 20, 60, 200, 400]):
            part = rng.choices(range(rng.choice([1, 2, 3, 9, 500])), k=rng.randint(1, 30))
            words += (part * rng.randint(1, 12))[:rng.randint(1, 200)]
        assert find_runs(np.array(words, np.int32)) == plain_runs(words), (case, words)


def test_long_repetitive_texts_end_soon():
    assert find_runs(np.zeros(1_000_000, np.int32)) == [(0, 1_000_000, 1)]
    part = np.arange(100_000, dtype=np.int32)
    assert find_runs(np.tile(part, 4)) == [(0, 400_000, 100_000)]


def test_texts_collapse_to_the_first_period(spark):
    # Made-up texts: null, empty, white space, a short loop, a loop inside other words, repeated rows.
    rows = [(1, None), (2, ""), (3, " \n\t"), (4, "a b " * 5), (5, "x " + "é b\n" * 12 + "é y"), (5, "x " + "é b\n" * 12 + "é y")]
    df = spark.createDataFrame(rows, "doc_id long, text string").withColumn("found", F.lit("clash"))
    got = [(r.doc_id, r.found.n_words, [tuple(x) for x in r.found.runs], r.found.collapsed)
           for r in periodic_runs(df).orderBy("doc_id").collect()]
    loop = (5, 27, [(1, 25, 2)], "x é b y")
    assert got == [(1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 10, [], "a b a b a b a b a b"), loop, loop]
    assert periodic_runs(df.limit(0)).count() == 0
