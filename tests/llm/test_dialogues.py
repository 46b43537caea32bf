"""Conversation repair against a plain search over all lists of edits."""

from __future__ import annotations

import random

from keyedflow.llm import dialogues


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, list[tuple[str, str]]]:
    """Cheapest edits turn by turn: the best list so far for each list of speakers' last state."""
    best = {"": (0, "", [])}

    def better(table, state, option):
        table[state] = min(table.get(state, option), option, key=lambda o: o[:2])

    def inserted(table):
        for _ in range(3):
            for state, (cost, edits, left) in list(table.items()):
                role = "assistant" if state == "user" else "user"
                better(table, role, (cost + 2, edits + "I", [*left, (role, "")]))
        return table

    seen = set()
    for role, text in turns:
        bad = not text.strip(dialogues.WHITE) or (role, text) in seen
        seen.add((role, text))
        extra = text.rstrip(dialogues.WHITE)[-1:] not in (".", "!", "?")
        then: dict = {}
        for state, (cost, edits, left) in inserted(best).items():
            better(then, state, (cost + 3, edits + "D", left))
            follows = "assistant" if state == "user" else "user"
            if not bad:
                better(then, follows, (cost + 2 + extra, edits + "R", [*left, (follows, text)]))
                if role == follows or (role == "system" and state == ""):
                    better(then, role, (cost + extra, edits + "K", [*left, (role, text)]))
        best = then
    return min((found for state, found in inserted(best).items() if state in ("", "assistant")), key=lambda o: o[:2])


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(8)
    # Made-up turns with blank, repeated, cut-off and misplaced ones; some conversations span several stretches.
    talks = {}
    for conv in range(150):
        size = rng.choice([1, 2, 3, 5, 8, 12, 40, 90])
        talks[conv] = [(rng.choice(["user", "assistant"] * 5 + ["system", "tool"]),
                        rng.choice(["", " \n", "same.", f"{i} done.", f"{i} done! ", f"{i} yes?", f"{i} cut"])) for i in range(size)]
    rows = [(conv, turn * 1000, *one) for conv, talk in talks.items() for turn, one in enumerate(talk)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report, repaired = dialogues.repair(df)
    got = {r.conv_id: r for r in report.collect()}
    left = {}
    for r in repaired.orderBy("conv_id", "stretch", "step").collect():
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    for conv, talk in talks.items():
        cost, audit, turns = plain_repair(talk)
        assert (got[conv].cost, got[conv].audit, left.get(conv, [])) == (cost, audit, turns), talk


def test_faults_are_counted_and_odd_rows_have_a_place(spark):
    # Made-up turns: a null number and text, a repeated turn, a null speaker, a missing number, a row of no conversation.
    rows = [(1, None, "user", None), (1, 0, "user", "Hi."), (1, 0, "user", "Hi."), (1, 3, None, "Well"), (2, 5, "user", ""),
            (None, 0, "user", "Lost."), (3, 0, "system", "Be kind."), (3, 1, "user", "Hi."), (3, 2, "assistant", "Hi!")]
    df = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, place int")
    report, repaired = dialogues.repair(df)
    got = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert got == {1: (2, 1, 1, 1, 3, 9, "DKDR"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 0, 0, 0, "KKK")}
    texts = [(r.conv_id, r.role, r.text) for r in repaired.orderBy("conv_id", "stretch", "step").collect()]
    assert texts[:2] == [(1, "user", "Hi."), (1, "assistant", "Well")] and len(texts) == 5
    report, repaired = dialogues.repair(df.limit(0))
    assert report.count() == repaired.count() == 0
