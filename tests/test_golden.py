"""Small tables, invented here, with the results of the keyed jobs worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from keyedflow.operators import ordered, partitions, ranking, text
from keyedflow.operators.buffered import full_groups
from keyedflow.operators.joins import join_filled, latest_per_key, lookup
from keyedflow.streaming.sinks import previous_version

# Two sensors report in turn; the second one stops early.
KEYED = [(1, 40, -8), (2, 41, 6), (3, 40, 1), (4, 41, 6), (5, 40, 0), (6, 40, 12), (7, 41, 1)]


def test_word_count_distinct_and_tokens(spark):
    lines = spark.createDataFrame([("mill,weir,mill",), ("weir,Mill",)], "line string")
    assert {(r.word, r["count"]) for r in text.word_count(lines).collect()} == {("mill", 2), ("weir", 2), ("Mill", 1)}
    assert {r.word for r in text.distinct_words(lines).collect()} == {"mill", "weir", "Mill"}
    assert sorted(r.word for r in text.tokens(lines, "line").collect()) == ["Mill", "mill", "mill", "weir", "weir"]


def test_line_tokens_positions(spark):
    lines = spark.createDataFrame([(1, "a,,b,,"), (2, ",,"), (3, ""), (4, ",a"), (5, "x,\n")], "line_id long, line string")
    got = sorted(tuple(r) for r in text.line_tokens(lines).collect())
    assert got == [(1, 1, "a"), (1, 2, ""), (1, 3, "b"), (3, 1, ""), (4, 1, ""), (4, 2, "a"), (5, 1, "x"), (5, 2, "\n")]


@pytest.fixture()
def crews_ports(spark):
    crews = spark.createDataFrame([(70, "Nadir"), (71, "Ebb"), (71, "Flow"), (90, None)], "id int, name string")
    ports = spark.createDataFrame([(71, "Quay"), (80, None), (90, "Lock")], "id int, city string")
    return crews, ports


def test_inner_left_and_right_joins_with_text_filler(spark, crews_ports):
    crews, ports = crews_ports
    inner = {tuple(r) for r in crews.join(ports, "id").select("id", "name", "city").collect()}
    assert inner == {(71, "Ebb", "Quay"), (71, "Flow", "Quay"), (90, None, "Lock")}
    left = {tuple(r) for r in join_filled(crews, ports, ["id"], {"city": "NULL"}).select("id", "name", "city").collect()}
    assert left == inner | {(70, "Nadir", "NULL")}
    # Port 80 has no crew and gets the filler; crew 90 exists, so its null name stays null.
    right = {tuple(r) for r in join_filled(ports, crews, ["id"], {"name": "NULL"}, how="right")
             .select("id", "city", "name").collect()}
    assert right == {(71, "Quay", "Ebb"), (71, "Quay", "Flow"), (80, None, "NULL"), (90, "Lock", None)}


def test_cross_product(spark):
    tides = spark.createDataFrame([("high",), ("low",), ("slack",)], "tide string")
    days = spark.createDataFrame([(30,), (31,)], "day int")
    assert tides.crossJoin(days).distinct().count() == 6


def test_lookup_latest_entry_wins_and_misses_stay_null(spark):
    entries = spark.createDataFrame([(9, "Ines", 33), (4, "Ines", 61), (7, None, 5), (8, "Odo", None), (2, "Odo", 44)],
                                    "seq long, name string, age int")
    people = spark.createDataFrame([("Odo",), ("Ines",), (None,), ("ines",)], "name string")
    table = latest_per_key(entries, "name", "seq", ["age"]).select("name", "age")
    assert {tuple(r) for r in lookup(people, table, "name").collect()} == {
        ("Ines", 33), ("Odo", None), (None, 5), ("ines", None)}


def test_ranking_first_n_group_first_n_and_group_top_n(spark):
    rows = [(10, 8, "fig"), (11, 8, "elm"), (12, 5, "oak"), (13, 8, "ash"), (14, 5, "yew")]
    df = spark.createDataFrame(rows, "seq long, k int, name string")
    assert [r.name for r in ranking.first_n(df, 2, ["seq"]).collect()] == ["fig", "elm"]
    early = {(r.k, r.name) for r in ranking.group_first_n(df, ["k"], 2, [F.col("seq")]).collect()}
    assert early == {(8, "fig"), (8, "elm"), (5, "oak"), (5, "yew")}
    low = {(r.k, r.name) for r in ranking.group_first_n(df, ["k"], 1, [F.col("name"), F.col("seq")]).collect()}
    assert low == {(8, "ash"), (5, "oak")}
    one = partitions.sorted_partitions(df, ["k"], [F.col("k").asc(), F.col("name").desc()], n=1)
    assert [(r.position, r.name) for r in one.orderBy("position").collect()] == [
        (1, "yew"), (2, "oak"), (3, "fig"), (4, "elm"), (5, "ash")]


def test_hash_and_range_placement_keep_keys_together(spark):
    # Key 0 holds two thirds of the rows.
    rows = [(0 if i % 3 else i, f"row {i}") for i in range(60)]
    df = spark.createDataFrame(rows, "k int, label string")
    for placed in (partitions.hash_partitions(df, ["k"], 2), partitions.range_partitions(df, ["k"], 2)):
        got = placed.collect()
        assert len(got) == 60
        parts = {}
        for r in got:
            parts.setdefault(r.k, set()).add(r.part)
        assert all(len(p) == 1 for p in parts.values())
    ranged = partitions.range_partitions(df, ["k"], 2).groupBy("part").agg(F.min("k"), F.max("k")).collect()
    spans = sorted((r[1], r[2]) for r in ranged)
    assert all(a[1] < b[0] for a, b in zip(spans, spans[1:]))


def _keyed(spark, rows=KEYED):
    return spark.createDataFrame(rows, "seq long, key long, v long")


@pytest.mark.parametrize("span", [1 << 22, 2])
def test_count_windows_running_sum_and_text(spark, span):
    df = _keyed(spark)
    bucket = F.expr(f"seq div {span}")
    windows = ordered.count_windows(df, "key", ["seq"], bucket, "v", 3, last_of="seq")
    got = {(r.key, r.seq, r.truncated, r.exact) for r in windows.select(
        "key", "seq", ordered.window_average("window_sum", 3, True).alias("truncated"),
        ordered.window_average("window_sum", 3, False).alias("exact")).collect()}
    assert got == {(40, 5, -2.0, -7 / 3), (41, 7, 4.0, 13 / 3)}
    run = ordered.running_aggregates(df, ["key"], ["seq"], bucket, {"total": ("sum", "v"), "text": ("concat", "v")})
    assert {r.seq: (r.total, r.text) for r in run.collect()} == {
        1: (-8, "-8"), 3: (-7, "-8 and 1"), 5: (-7, "-8 and 1 and 0"), 6: (5, "-8 and 1 and 0 and 12"),
        2: (6, "6"), 4: (12, "6 and 6"), 7: (13, "6 and 6 and 1")}


def test_window_average_rounds_toward_zero_and_skips_partial_windows(spark):
    neg = _keyed(spark, [(1, 1, -4), (2, 1, -2), (3, 1, -5)])
    w = ordered.count_windows(neg, "key", ["seq"], F.lit(0), "v", 3)
    got = w.select(ordered.window_average("window_sum", 3, True), ordered.window_average("window_sum", 3, False)).first()
    assert tuple(got) == (-3.0, -3.6666666666666665)
    five = _keyed(spark, [(1, 1, 5), (2, 1, 5), (3, 1, 5), (4, 1, 9), (5, 1, 9)])
    w5 = ordered.count_windows(five, "key", ["seq"], F.lit(0), "v", 3)
    assert [r[0] for r in w5.select(ordered.window_average("window_sum", 3, True)).collect()] == [5.0]


def test_running_sum_overflow_fails(spark):
    df = _keyed(spark, [(1, 1, 9223372036854775807), (2, 1, 1)])
    setting = "spark.sql.ansi.enabled"
    before = spark.conf.get(setting)
    try:
        for ansi in ("true", "false"):
            spark.conf.set(setting, ansi)
            for span in (0, 1):
                bucket = F.lit(0) if span == 0 else F.col("seq")
                run = ordered.running_aggregates(df, ["key"], ["seq"], bucket, {"total": ("sum", "v")})
                with pytest.raises(Exception, match="64-bit|ARITHMETIC_OVERFLOW"):
                    run.collect()
            sums = df.groupBy("key").agg(ordered.checked_sum(F.col("v")))
            with pytest.raises(Exception, match="64-bit|ARITHMETIC_OVERFLOW"):
                sums.collect()
    finally:
        spark.conf.set(setting, before)


@pytest.mark.parametrize("values", [[-9, 5, 5], [5, -9, 5]])
def test_only_totals_count_as_overflow(spark, values):
    large = 10**18
    df = _keyed(spark, [(i, 1, v * large) for i, v in enumerate(values)])
    for bucket in (F.lit(0), F.expr("(seq + 1) div 2"), F.col("seq")):
        run = ordered.running_aggregates(df, ["key"], ["seq"], bucket, {"total": ("sum", "v")}).orderBy("seq")
        assert [r.total for r in run.collect()] == [sum(values[:i + 1]) * large for i in range(3)]
    turned = df.orderBy(F.desc("v")).coalesce(1)
    assert turned.groupBy("key").agg(ordered.checked_sum(F.col("v"))).first()[1] == large


def test_totals_are_aggregated_before_they_move(spark):
    run = ordered.running_aggregates(_keyed(spark), ["key"], ["seq"], F.expr("seq div 2"), {"total": ("sum", "v")})
    plan = run._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in plan


def test_a_missing_state_version_is_an_error(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/state/version=0")
    assert previous_version(spark, f"{scratch}/state", 0) is None
    assert previous_version(spark, f"{scratch}/state", 1).count() == 3
    with pytest.raises(AnalysisException):
        previous_version(spark, f"{scratch}/state", 2)


def test_buffered_groups_hold_the_remainder(spark):
    df = spark.createDataFrame([(i, f"crate {i}") for i in range(3, 10)], "seq long, name string")
    groups = full_groups(df, ["seq"], F.expr("seq div 2"), 3).orderBy("group_no").collect()
    assert [[x.seq for x in g.rows] for g in groups] == [[3, 4, 5], [6, 7, 8]]
    flushed = full_groups(df, ["seq"], F.lit(0), 3, flush_remainder=True).orderBy("group_no").collect()
    assert [len(g.rows) for g in flushed] == [3, 3, 1]
