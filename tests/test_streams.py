"""Stream forms: the same rows as the batch forms, across several micro-batches and a stop and restart."""

from __future__ import annotations

import datetime as dt
import hashlib
import os

import pandas as pd
import pytest

from keyedflow.operators.keyed import new_maximum_step
from keyedflow.plans import  readings, text
from keyedflow.streaming.lists import deliver_to_lists, list_service, list_table, read_lists
from keyedflow.streaming.upsert import upsert_latest_stream

T0 = dt.datetime(2026, 3, 1)


def _reading_rows():
    # Made-up feed lines, including the dirty forms the feed can carry.
    texts = ["7,3", "7,5", "1,4", "7,7", "1,2", "", "7,", "abc", "1,5", "7,-11", " 2,1", "2,1 ", "7,٣",
             "2,9,,", "7,5", "1,1,extra", "2,12.5", "7,9223372036", "2,-4", "2,-2", "2,-5", "7,1"]
    return [(i + 1, T0 + dt.timedelta(minutes=i), t) for i, t in enumerate(texts)]


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


LINES = "line_id long, arrived_at timestamp_ntz, line string"

BATCH_FORMS = {
    "running_sum": readings.reading_running_sum,
    "running_text": readings.reading_running_concat,
    "window_truncated": readings.reading_window_avg_truncated,
    "window_exact": readings.reading_window_avg_exact,
    "new_maximum": readings.reading_running_max,
    "groups": readings.buffered_group_write,
}


def test_new_maximum_step_equals_running_max(spark):
    rows = pd.DataFrame({"line_id": [1, 2, 3, 4, 5], "key": [1] * 5, "value": [3, 3, 5, 4, 6]})
    state, out = new_maximum_step(None, rows.iloc[:2].reset_index(drop=True))
    state, out2 = new_maximum_step(state, rows.iloc[2:].reset_index(drop=True))
    assert list(out.line_id) + list(out2.line_id) == [1, 3, 5]


ORDER_LINES = "line_id long, source string, arrived_at timestamp_ntz, line string"


ENTRIES = "list_name string, partition int, offset long, value string"


def test_list_pushes_are_newest_first_and_not_repeated_on_replay(spark, scratch):
    push = list_table(f"{scratch}/lists")
    for _ in range(2):
        push(spark.createDataFrame([("b", 0, i, str(i)) for i in (1, 2, 3)], ENTRIES), 0)
    push(spark.createDataFrame([("b", 0, 4, "4")], ENTRIES), 1)
    got = read_lists(spark, f"{scratch}/lists", ENTRIES, span=2)
    assert [(r.value, r.position) for r in got.orderBy("position").collect()] == [
        ("4", 1), ("3", 2), ("2", 3), ("1", 4)]


class FolderClient:
    """Stands in for a list service in the test: one file for each transaction."""

    def __init__(self, folder):
        self.folder = folder

    def applied(self, marker):
        return os.path.exists(f"{self.folder}/{marker}")

    def push(self, marker, entries):
        with open(f"{self.folder}/{marker}", "x") as out:
            out.write(",".join(e.value for e in entries))

    def close(self):
        pass


def test_list_service_gets_bounded_chunks_once(spark, scratch):
    push = list_service(lambda: FolderClient(scratch), "job", "list_name", ["partition", "offset"], chunk=2)
    batch = spark.createDataFrame([("b", 0, i, str(i)) for i in range(5)], ENTRIES)
    push(batch, 0)
    lost = sorted(os.listdir(scratch))[1]
    os.remove(f"{scratch}/{lost}")
    push(batch, 0)
    assert sorted(open(f"{scratch}/{f}").read() for f in os.listdir(scratch)) == ["0,1", "2,3", "4"]


def test_age_upsert_keeps_the_latest_entry_across_batches_and_replays(spark, scratch):
    schema = "entry_id long, name string, age int"
    # Made-up age entries: repeated names, a null age, out-of-range ages.
    first = [(1, "zs", 18), (2, "ww", 17), (3, "Zs", 40)]
    second = [(4, "ww", 27), (5, "zs", None), (6, "ls", 212)]
    table = f"{scratch}/ages"

    def run():
        entries = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/in")
        return upsert_latest_stream(spark, entries, "name", "entry_id", ["age"], table)

    _write(spark, first, schema, f"{scratch}/in")
    run()
    _write(spark, second, schema, f"{scratch}/in")
    got = run()
    again = run()
    want = {("zs", 5, None), ("ww", 4, 27), ("Zs", 3, 40), ("ls", 6, 212)}
    assert {tuple(r) for r in got.collect()} == want
    assert {tuple(r) for r in again.collect()} == want


def test_list_delivery_on_a_timed_trigger_resumes_after_a_stop(spark, scratch):
    incoming, root, checkpoint = f"{scratch}/in", f"{scratch}/lists", f"{scratch}/ckpt"
    _write(spark, [("b", 0, i, str(i)) for i in range(3)], ENTRIES, incoming)

    def start():
        stream = spark.readStream.schema(ENTRIES).parquet(incoming)
        return deliver_to_lists(stream, list_table(root), checkpoint, trigger_seconds=5)

    query = start()
    query.processAllAvailable()
    query.stop()
    _write(spark, [("b", 0, i, str(i)) for i in range(3, 5)], ENTRIES, incoming)
    query = start()
    query.processAllAvailable()
    query.stop()
    got = read_lists(spark, root, ENTRIES).orderBy("position").collect()
    assert [r.value for r in got] == ["4", "3", "2", "1", "0"]
