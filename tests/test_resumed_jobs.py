"""Jobs that keep state: hand-worked rows, stops and restarts, merges in any order."""

from __future__ import annotations

import datetime as dt
import random

from keyedflow.operators.middles import exact_middles
from keyedflow.plans import readings

T0 = dt.datetime(2026, 3, 1)
LINES = "line_id long, sent_at timestamp_ntz, arrived_at timestamp_ntz, line string"


def feed(spark, folder, rows):
    """Add one file of made-up ``(line_id, sent, arrived, line)`` rows, with times in minutes."""
    timed = [(i, None if sent is None else T0 + dt.timedelta(minutes=sent), T0 + dt.timedelta(minutes=at), line)
             for i, sent, at, line in rows]
    spark.createDataFrame(timed, LINES).coalesce(1).write.mode("append").parquet(folder)


def stream(spark, folder):
    return spark.readStream.schema(LINES).option("maxFilesPerTrigger", 1).parquet(folder)


def test_middles_equal_sorting(spark):
    rng = random.Random(6)
    # One key with most rows, one of extreme numbers, one of equal ones, and nulls.
    values = {7: [round(rng.gauss(0, 50)) for _ in range(3000)] + [10**12, -10**15],
              1: [(1 << 63) - 1, -(1 << 63), 0, 5], 2: [4] * 9, 3: [-8], 4: [rng.randrange(-10**18, 10**18) for _ in range(201)]}
    rows = [(key, value) for key, some in values.items() for value in some] + [(None, 1), (5, None)]
    got = exact_middles(spark.createDataFrame(rows, "key long, value long"), "key", "value").collect()
    assert {r.key: (r["count"], int(r.middle)) for r in got} == {
        key: (len(some), sorted(some)[(len(some) + 1) // 2 - 1]) for key, some in values.items()}


def test_outliers_leave_the_readings_of_a_frequent_key_unsorted(spark, sf001, capsys):
    readings.reading_outliers(spark, sf001).explain()
    assert "ShuffledHashJoin" in capsys.readouterr().out
