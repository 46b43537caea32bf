"""Jobs whose exact rows are open, checked by their laws; and plan shapes that matter at scale."""

from __future__ import annotations

import contextlib
import io
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from keyedflow.operators import ordered
from keyedflow.plans import members, messages, readings, text
from tests.oracle import duck, sql_rows


@pytest.fixture(scope="module")
def valid(spark, sf001):
    return [tuple(r) for r in readings.valid_readings(spark, sf001).collect()]


def test_hash_placement_keeps_each_key_in_one_partition(spark, sf001, valid):
    got = readings.reading_hash_partitions(spark, sf001).collect()
    assert sorted((r.line_id, r.key, r.value) for r in got) == sorted(valid)
    parts = defaultdict(set)
    for r in got:
        parts[r.key].add(r.part)
    assert all(len(p) == 1 for p in parts.values())


def test_range_placement_is_contiguous_and_ordered(spark, sf001, valid):
    got = readings.reading_range_partitions(spark, sf001, n=2).collect()
    assert sorted((r.line_id, r.key, r.value) for r in got) == sorted(valid)
    part_of = {}
    for r in got:
        assert part_of.setdefault(r.key, r.part) == r.part
    keys = sorted(part_of)
    assert all(part_of[a] <= part_of[b] for a, b in zip(keys, keys[1:]))
    assert set(part_of.values()) <= {0, 1}


def test_sorted_partitions_follow_key_then_value_descending(spark, sf001, valid):
    got = readings.reading_sorted_partitions(spark, sf001).collect()
    assert sorted((r.line_id, r.key, r.value) for r in got) == sorted(valid)
    by_part = defaultdict(list)
    for r in got:
        by_part[r.part].append(r)
    for rows in by_part.values():
        rows.sort(key=lambda r: r.position)
        assert [r.position for r in rows] == list(range(1, len(rows) + 1))
        order = [(r.key, -r.value) for r in rows]
        assert order == sorted(order)
    parts = defaultdict(set)
    for r in got:
        parts[r.key].add(r.part)
    assert all(len(p) == 1 for p in parts.values())


def test_approximate_counts_and_quantiles_are_within_bounds(spark, sf001, valid):
    con = duck(sf001)
    exact_words = sql_rows(con, f"SELECT count(*) FROM ({text.DISTINCT_TOKENS_SQL})")
    (exact_words,) = list(exact_words)[0]
    est = text.approx_distinct_words(spark, sf001).first().distinct_words
    assert abs(est - exact_words) <= 0.03 * exact_words
    keys = len({k for _, k, _ in valid})
    est_keys = readings.approx_distinct_reading_keys(spark, sf001).first().distinct_keys
    assert abs(est_keys - keys) <= 0.03 * keys
    values = sorted(v for _, _, v in valid)
    n = len(values)
    for r in readings.approx_reading_quantiles(spark, sf001).collect():
        at_most = sum(1 for v in values if v <= r.value)
        below = sum(1 for v in values if v < r.value)
        target = r.p * n
        assert below - 0.01 * n <= target <= at_most + 0.01 * n, r


def test_heavy_words_meet_the_share_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in text.word_count(spark, sf001).collect()}
    total = sum(counts.values())
    got = {r.word: r.est_count for r in text.approx_heavy_words(spark, sf001).collect()}
    assert {w for w, c in counts.items() if c > 0.001 * total} <= set(got)
    assert all(counts[w] >= 0.0005 * total and abs(c - counts[w]) <= 0.0005 * total for w, c in got.items())


def test_counted_text_write_keeps_lines_with_breaks_whole(spark, sf001, scratch):
    out = f"{scratch}/copy"
    assert text.counted_text_write(spark, sf001, out=out).first().lines_written == 6400
    back = spark.read.option("lineSep", "\x1e").text(out)
    original = spark.read.parquet(f"{sf001}/text_lines.parquet").select("line")
    assert Counter(r[0] for r in back.collect()) == Counter(r[0] for r in original.collect())


@pytest.mark.parametrize("job,keyed", [(messages.message_list_delivery, False), (messages.message_lists_by_key, True)])
def test_list_delivery_pushes_every_value_once_newest_first(spark, sf001, job, keyed):
    got = job(spark, sf001).collect()
    msgs = spark.read.parquet(f"{sf001}/messages.parquet").where("topic = 'meter-feed' and value is not null")
    if keyed:
        msgs = msgs.where("msg_key is not null")
    expected = Counter((r.msg_key if keyed else "b", r.partition, r.offset, r.value) for r in msgs.collect())
    assert Counter((r.list_name, r.partition, r.offset, r.value) for r in got) == expected
    lists = defaultdict(list)
    for r in got:
        lists[r.list_name].append(r)
    for entries in lists.values():
        assert sorted(r.position for r in entries) == list(range(1, len(entries) + 1))
        by_partition = defaultdict(list)
        for r in entries:
            by_partition[r.partition].append(r)
        for rows in by_partition.values():
            rows.sort(key=lambda r: r.offset)
            assert all(a.position > b.position for a, b in zip(rows, rows[1:]))


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_lookup_is_broadcast_and_members_are_not_shuffled(spark, sf001):
    plan = _plan(members.age_lookup(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_word_count_pre_aggregates_before_the_shuffle(spark, sf001):
    plan = _plan(text.word_count(spark, sf001))
    assert "partial_count" in plan


def test_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(messages.read_message_topic(spark, sf001))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,meter-feed)]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan
    assert "msg_key" not in plan


def test_a_hot_key_is_spread_over_several_tasks(spark):
    rows = spark.range(20000).select(
        (F.col("id") + 1).alias("seq"), F.lit(7).cast("long").alias("key"), F.lit(1).cast("long").alias("v"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        out = ordered.running_aggregates(rows, ["key"], ["seq"], F.expr("seq div 1000"), {"total": ("sum", "v")})
        tasks = out.select(F.spark_partition_id().alias("task")).distinct().count()
        assert tasks > 1
        assert sorted(r.total for r in out.collect()) == list(range(1, 20001))
    finally:
        spark.conf.set(setting, before)
