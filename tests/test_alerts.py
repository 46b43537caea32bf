"""Jobs that watch time pass or keep summaries: hand-worked rows, restarts and stated errors."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from keyedflow.operators.components import linked_groups
from keyedflow.plans import alerts, delays, identities, order_backlog, topic_upkeep

T0 = dt.datetime(2026, 3, 1)
LINES = "line_id long, arrived_at timestamp_ntz, line string"


def at(hours: float) -> dt.datetime:
    return T0 + dt.timedelta(hours=hours)


def add(spark, folder, rows, schema=LINES):
    """Add one file of made-up rows to a feed."""
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def feed(spark, folder, schema=LINES):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_a_silence_is_reported_once_and_then_forgotten(spark, scratch):
    incoming, folder = f"{scratch}/in", f"{scratch}/job"

    def silences():
        return sorted(tuple(r) for r in alerts.watch_silences(spark, feed(spark, incoming), folder).collect())

    add(spark, incoming, [(1, at(0), "7,5"), (2, at(1), "7,6"), (3, at(1), "8,1"), (4, at(25), "7,9")])
    assert silences() == []  # 24 hours exactly are no silence
    add(spark, incoming, [(5, at(25.5), "not a reading")])
    first = [(8, 3, 1, at(1), 1)]
    assert silences() == first
    state = spark.read.parquet(f"{folder}/heard/changes=1").collect()
    assert {(r.key, r.last is None) for r in state} == {(8, True), (None, False)}
    add(spark, incoming, [(6, at(49), "8,2"), (7, at(49), "7,1")])
    add(spark, incoming, [(8, at(100), "9,1")])
    assert silences() == [(7, 7, 1, at(49), 4), *first, (8, 6, 2, at(49), 1)]


def test_overdue_orders_are_reported_once_across_restarts(spark, scratch):
    items, deliveries, folder = f"{scratch}/items", f"{scratch}/deliveries", f"{scratch}/job"

    def overdue():
        found = alerts.watch_deliveries(spark, feed(spark, items), feed(spark, deliveries), folder)
        return sorted((r.order_id, r.item_line_id, r.due_at) for r in found.collect())

    add(spark, items, [(1, at(0), "1,pen,2.5"), (2, at(0), "2,cup,3"), (3, at(2), "3,hat,4"), (4, at(3), "4,map,1")])
    add(spark, deliveries, [(1, at(1), "3,,Oslo"), (2, at(3), "2,,")])
    assert overdue() == []
    add(spark, items, [(5, at(20), "1,pen,9"), (6, at(20), "3,hat,4")])
    add(spark, deliveries, [(3, at(24), "2,,Rome")])  # just in time
    assert overdue() == [(1, 1, at(24))]
    add(spark, items, [(7, at(90), "1,pen,2.5"), (8, at(90), "5,fan,1")])
    add(spark, deliveries, [(4, at(91), "4,,Bonn")])  # too late
    assert overdue() == [(1, 1, at(24)), (4, 4, at(27))]


def test_retries_are_dropped_across_batches(spark, scratch):
    schema = topic_upkeep.MESSAGE_SCHEMA
    rng = random.Random(4)
    # Made-up messages, many with equal text, some produced late; null and empty texts among them.
    rows = [("feed", rng.randrange(2), i, rng.choice(["a", "a", "b", "", None]), rng.choice(["1", "2", "", None]),
             at(round(i / 20 + rng.choice([0, 0, 0, -1, -2.5]), 2))) for i in range(400)]
    for start in range(0, 400, 100):
        add(spark, f"{scratch}/in", rows[start:start + 100], schema)
        got = topic_upkeep.drop_retries(spark, feed(spark, f"{scratch}/in", schema), f"{scratch}/job")
    hour = dt.timedelta(hours=1)
    want = [m for m in rows if None in m[3:5] or not any(
        o[:2] == m[:2] and o[2] < m[2] and o[3:5] == m[3:5] and abs(o[5] - m[5]) <= hour for o in rows)]
    assert sorted(r.offset for r in got.collect()) == [m[2] for m in want]
    assert len(want) < 350


def test_an_unfinished_archive_is_not_read(spark, scratch):
    sent = [("t", 0, 1, "k", "x", at(0)), ("t", 0, 2, None, "", at(1))]
    # Made-up archive: a cut value, a row stored twice, and an offset that the topic lacks.
    kept = [("t", 0, 1, "k", "", at(3)), ("t", 0, 1, "k", "x", at(2)), ("t", 0, 9, "k", None, at(2)), ("t", 0, 9, "k", "y", at(2))]
    messages = spark.createDataFrame(sent, topic_upkeep.MESSAGE_SCHEMA)
    archived = spark.createDataFrame(kept, topic_upkeep.MESSAGE_SCHEMA.replace("produced_at", "archived_at"))
    topic_upkeep.replace_archive(topic_upkeep.mended_archive(messages, archived), scratch)
    archived.write.parquet(f"{scratch}/version=2")  # a later version that never got complete
    want = [("t", 0, 1, "k", "x", at(2)), ("t", 0, 2, None, "", at(1)), ("t", 0, 9, "k", "y", at(2))]
    stored = topic_upkeep.read_archive(spark, scratch)
    assert sorted(map(tuple, stored.collect()), key=lambda r: r[2]) == want
    topic_upkeep.replace_archive(topic_upkeep.mended_archive(messages, stored), scratch)
    assert sorted(map(tuple, topic_upkeep.read_archive(spark, scratch).collect()), key=lambda r: r[2]) == want


def test_merged_delay_summaries_keep_the_stated_error(spark, sf001, scratch):
    lines = pd.read_parquet(f"{sf001}/reading_lines.parquet", columns=["sent_at", "arrived_at"]).dropna()
    lines["delay"] = (lines.arrived_at - lines.sent_at).dt.total_seconds()
    lines["day"] = lines.arrived_at.dt.date
    got = delays.feed_delay_percentiles(spark, sf001, f"{scratch}/days").collect()
    assert {r.day for r in got} == set(lines.day)
    assert spark.read.parquet(f"{scratch}/days").count() == len(got)
    for row in got:
        own = lines.delay[(lines.day <= row.day) & (lines.day > row.day - dt.timedelta(days=7))]
        assert row.lines == len(own)
        for name, share in delays.SHARES.items():
            assert (own == row[name]).any()
            assert (own < row[name]).sum() <= (share + 0.002) * len(own) + 1
            assert (own <= row[name]).sum() >= (share - 0.002) * len(own) - 1


def test_backlog_keeps_small_prices_beside_huge_ones(spark):
    day = [T0.date() + dt.timedelta(days=i) for i in range(5)]
    orders = [(day[0], day[2], 1e300), (day[0], None, 0.25), (day[0], day[0], 9.0), (day[1], None, float("nan")), (day[4], day[4], 1.0)]
    got = order_backlog.daily_backlog(spark.createDataFrame(orders, "placed_on date, delivered_on date, price double"))
    assert sorted(map(tuple, got.collect())) == [
        (day[0], 3, 1, 2, 1e300), (day[1], 1, 0, 3, 1e300), (day[2], 0, 1, 2, 0.25), (day[3], 0, 0, 2, 0.25), (day[4], 1, 1, 2, 0.25)]
    assert order_backlog.daily_backlog(spark.createDataFrame([], "placed_on date, delivered_on date, price double")).count() == 0


def test_linked_groups_equal_a_plain_search(spark):
    rng = random.Random(9)
    # A long chain, random links with repeats, and ids linked to themselves.
    links = [(i, i + 1) for i in range(1000, 1060)] + [(rng.randrange(200), rng.randrange(200)) for _ in range(90)] + [(5, 5)]
    lowest = {i: i for link in links for i in link}
    for _ in lowest:
        for a, b in links:
            lowest[a] = lowest[b] = min(lowest[a], lowest[b])
    linked = {i for a, b in links if a != b for i in (a, b)}
    got = linked_groups(spark.createDataFrame(links, "a long, b long")).collect()
    assert sorted(map(tuple, got)) == sorted((i, lowest[i]) for i in linked)
    assert linked_groups(spark.createDataFrame([], "a long, b long")).count() == 0


def test_people_share_a_name_and_a_city(spark):
    # Made-up members: accents in both forms, outer space, letter case, and empty texts that link nobody.
    names = [(1, "Zoé"), (2, " zoé "), (3, "Zoé"), (4, "Bo"), (4, "Zoé"), (5, "bo"), (6, " "), (7, ""), (8, None), (2, "x")]
    cities = [(1, "Rome"), (2, "ROME "), (3, "Oslo"), (4, "oslo"), (5, "Oslo"), (6, "Oslo"), (7, "Oslo"), (9, "Rome"), (8, None)]
    got = identities.same_people(spark.createDataFrame(names, "member_id long, name string"),
                                 spark.createDataFrame(cities, "member_id long, city string"))
    assert dict(map(tuple, got.collect())) == {1: 1, 2: 1, 3: 3, 4: 3, 5: 3, 6: 6, 7: 7, 8: 8}
