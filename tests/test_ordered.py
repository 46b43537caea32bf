"""The balanced ordered scans and the pairing rule against plain sequential models."""

from __future__ import annotations

import hashlib
import itertools
import random
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyedflow.operators import ordered

rows_strategy = st.lists(
    st.tuples(st.integers(0, 3), st.integers(-50, 50)), min_size=1, max_size=60
)


def _model(rows):
    """Sequential model of the running aggregates, rows given as (seq, key, value) in seq order."""
    out, seen = {}, defaultdict(list)
    for seq, key, value in rows:
        before = seen[key][:]
        seen[key].append(value)
        out[seq] = dict(
            count=len(seen[key]), total=sum(seen[key]), top=max(seen[key]),
            before=max(before) if before else None, prev=before[-1] if before else None,
            text=" and ".join(str(v) for v in seen[key]),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, span=st.integers(1, 9), seed=st.integers(0, 1000))
def test_running_aggregates_match_a_sequential_model(spark, rows, span, seed):
    seqs = random.Random(seed).sample(range(1, 500), len(rows))
    seqs.sort()
    data = [(s, k, v) for s, (k, v) in zip(seqs, rows)]
    df = spark.createDataFrame(data, "seq long, key long, value long")
    got = ordered.running_aggregates(
        df, ["key"], ["seq"], F.expr(f"seq div {span}"),
        {"count": ("count", None), "total": ("sum", "value"), "top": ("max", "value"),
         "before": ("max_before", "value"), "prev": ("previous", "value"), "text": ("concat", "value")},
    ).collect()
    want = _model(data)
    assert {r.seq: dict(count=r["count"], total=r.total, top=r.top, before=r.before, prev=r.prev, text=r.text)
            for r in got} == want


def test_long_running_texts_are_whole_in_every_share(spark):
    pieces = [None if i % 50 == 0 else chr(97 + i % 26) * 900 for i in range(400)]
    rows = [(i, key, piece) for i, piece in enumerate(pieces) for key in (None, 7)] + [(0, 1, "a"), (1, 1, None), (0, 2, None)]
    got = ordered.running_aggregates(spark.createDataFrame(rows, "seq long, key long, piece string"), ["key"], ["seq"],
                                     F.expr("seq div 60"), {"text": ("concat", "piece")})
    sofar, want = defaultdict(list), {}
    for seq, key, piece in rows:
        sofar[key] += [] if piece is None else [piece]
        want[seq, key] = hashlib.sha256(" and ".join(sofar[key]).encode()).hexdigest()
    assert len(" and ".join(sofar[7])) > ordered.TEXT_STEP * ordered.TEXT_SHARES
    assert {(r.seq, r.key): r.hash for r in got.select("seq", "key", F.sha2("text", 256).alias("hash")).collect()} == want


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=rows_strategy, span=st.integers(1, 9))
def test_global_positions_and_count_windows(spark, rows, span):
    data = [(i * 3 + 1, k, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "seq long, key long, value long")
    pos = {r.seq: r.position for r in ordered.positions(df, [], ["seq"], F.expr(f"seq div {span}")).collect()}
    assert pos == {s: i + 1 for i, (s, _, _) in enumerate(data)}
    windows = ordered.count_windows(df, "key", ["seq"], F.expr(f"seq div {span}"), "value", 3, last_of="seq")
    got = {(r.key, r.seq, int(r.window_sum)) for r in windows.collect()}
    want, seen = set(), defaultdict(list)
    for s, k, v in data:
        seen[k].append((s, v))
        if len(seen[k]) % 3 == 0:
            last = seen[k][-3:]
            want.add((k, last[-1][0], sum(x[1] for x in last)))
    assert got == want


def _pair_model(sides):
    """Sequential pairing: a record consumes the other side's waiting record, else waits, replacing its own."""
    waiting, pairs = None, []
    for i, s in enumerate(sides):
        if waiting is not None and sides[waiting] != s:
            pairs.append((waiting, i) if sides[waiting] == "L" else (i, waiting))
            waiting = None
        else:
            waiting = i
    return pairs, waiting

