"""Repairing conversations whose turns are empty, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in alternation, starting with a user and ending with an
assistant. The repair is the cheapest list of edits, one for each turn and one
for each turn put in between:

* ``D`` deletes a turn (3); blank turns and repeated ones must go;
* ``I`` inserts an empty turn (2);
* ``K`` keeps a turn (0), and ``R`` gives it the other speaker (2); a turn that was cut off costs 1 more.

Of equally cheap lists, the one whose letters come first in ASCII order is taken.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from keyedflow.llm.staging import staged
from keyedflow.operators.ordered import running_aggregates

WHITE = " \t\n\v\f\r"
# Turns that one search covers; longer conversations are searched in stretches that are then joined.
STRETCH = 32
# Turn numbers that one task puts in order.
TURN_SPAN = 4096

# What a repaired conversation holds so far, and the speaker that must follow.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {NOTHING: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Inserted after the last turn.
TAIL = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
# Turns are marked by initial, in upper case if cut off; "-" and "+" are other speakers, "x" must be deleted.
KEPT = {"s": SYSTEM, "S": SYSTEM, "u": USER, "U": USER, "a": ASSISTANT, "A": ASSISTANT}
CUT_OFF = "SUA+"
LEAST = {"x": 3, "-": 2, "+": 3, "S": 1, "U": 1, "A": 1}
DELETE, INSERT, RENAME = 3, 2, 2


@lru_cache(maxsize=1 << 16)
def cheapest_edits(marks: str, entry: int, goal: int) -> tuple[int, str] | None:
    """Cost and letters of the cheapest edits that lead from state ``entry`` to ``goal``; None if none do.

    A depth-first search tries edits in ASCII order and gives up beyond a cost
    limit, which rises until a path fits. So the first path found is the
    cheapest and the first of its cost. States that failed are remembered with
    what was left to spend. The last edit is always that of the last turn.
    """
    least = [0] * (len(marks) + 1)
    for i in range(len(marks) - 1, -1, -1):
        least[i] = least[i + 1] + LEAST.get(marks[i], 0)
    failed: dict[tuple[int, int], int] = {}
    path: list[str] = []

    def search(at: int, state: int, left: int) -> bool:
        if at == len(marks):
            return state == goal
        # The first two states never come back.
        if left < least[at] or failed.get((at, state), -1) >= left or goal < USER and state > goal:
            return False
        mark, follows = marks[at], NEXT[state]
        kept = KEPT.get(mark)
        extra = mark in CUT_OFF
        options = [("D", DELETE, at + 1, state), ("I", INSERT, at, follows)]
        if kept == follows or (kept == SYSTEM and state == NOTHING):
            options.append(("K", extra, at + 1, kept))
        if mark != "x":
            options.append(("R", RENAME + extra, at + 1, follows))
        for letter, cost, where, then in options:
            path.append(letter)
            if cost <= left and search(where, then, left - cost):
                return True
            path.pop()
        failed[at, state] = left
        return False

    # Deleting all turns and inserting two always suffices where the goal can be reached.
    for limit in range(least[0], DELETE * len(marks) + 2 * INSERT + 1):
        if search(0, entry, limit):
            return limit, "".join(path)
    return None


def join_stretches(stretches: list[list[dict]]) -> tuple[int, list[tuple[int, str]]]:
    """Choose one option of each stretch.

    Returns the cost, and the state before each stretch with its edits; those of the tail come last.
    """
    rest = {state: INSERT * len(tail) for state, tail in TAIL.items()}
    steps = []
    for options in reversed(stretches):
        best: dict[int, tuple[int, str, int]] = {}
        for option in options:
            if option["goal"] in rest:
                found = option["cost"] + rest[option["goal"]], option["edits"], option["goal"]
                best[option["entry"]] = min(found, best.get(option["entry"], found))
        steps.append(best)
        rest = {state: cost for state, (cost, _, _) in best.items()}
    cost, state, chosen = rest[NOTHING], NOTHING, []
    for best in reversed(steps):
        chosen.append((state, best[state][1]))
        state = best[state][2]
    return cost, [*chosen, (state, TAIL[state])]


def edited_turns(state: int, edits: str, marks: str) -> list[dict]:
    """Turns that edits leave: the place of the old turn (none for a new one) and the speaker (none if unchanged)."""
    at, left = 0, []
    for letter in edits:
        if letter in "IR":
            state = NEXT[state]
            left.append({"at": None if letter == "I" else at, "role": NAMES[state]})
        elif letter == "K":
            state = KEPT[marks[at]]
            left.append({"at": at, "role": None})
        at += letter != "I"
    return left


OPTIONS = pa.list_(pa.struct(
    [("entry", pa.int32()), ("goal", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
CHOICE = pa.struct([("cost", pa.int64()), ("steps", pa.list_(pa.struct([("entry", pa.int32()), ("edits", pa.string())])))])
TURNS = pa.list_(pa.struct([("at", pa.int64()), ("role", pa.string())]))


@F.arrow_udf(from_arrow_type(OPTIONS))
def _options(marks: pa.Array, first: pa.Array) -> pa.Array:
    return pa.array([
        [{"entry": entry, "goal": goal, "cost": found[0], "edits": found[1]}
         for entry in ([NOTHING] if is_first else TAIL) for goal in TAIL
         if (found := cheapest_edits(stretch, entry, goal))]
        for stretch, is_first in zip(marks.to_pylist(), first.to_pylist())], OPTIONS)


@F.arrow_udf(from_arrow_type(CHOICE))
def _chosen(stretches: pa.Array) -> pa.Array:
    found = (join_stretches([stretch["options"] for stretch in one]) for one in stretches.to_pylist())
    return pa.array([{"cost": cost, "steps": [{"entry": entry, "edits": edits} for entry, edits in steps]}
                     for cost, steps in found], CHOICE)


@F.arrow_udf(from_arrow_type(TURNS))
def _turns(entry: pa.Array, edits: pa.Array, marks: pa.Array) -> pa.Array:
    return pa.array([edited_turns(*row) for row in zip(entry.to_pylist(), edits.to_pylist(), marks.to_pylist())], TURNS)


def _marked(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Number each conversation's turns from 0. Returns them with their faults, and with their texts."""
    initial = F.substring("role", 1, 1)
    kept = turns.where("conv_id is not null").select(
        "conv_id", F.col("turn").cast("bigint").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text")).withColumn("initial", initial)
    span = F.coalesce(F.expr(f"turn div {TURN_SPAN}"), F.lit(-(1 << 62)))
    ordered = running_aggregates(kept, ["conv_id"], ["turn", "role", "text"], span, {
        "place": ("count", None), "turn_before": ("previous", "turn"), "initial_before": ("previous", "initial")})
    last = F.substring(F.rtrim("text", F.lit(WHITE)), -1, 1)
    rows = staged(ordered.select(
        "conv_id", (F.col("place") - 1).alias("place"), "turn", "role", "text", "initial",
        F.md5(F.concat_ws("\0", "role", "text")).alias("twin"),
        (last == "").alias("blank"), (~last.isin("", ".", "!", "?")).alias("cut_off"),
        F.coalesce(F.col("turn") != F.col("turn_before"), F.col("turn").isNotNull()).alias("new_turn"),
        ((F.col("place") > 1) & ~F.concat("initial_before", "initial").isin("su", "ua", "au")).alias("illegal")), "turns")
    twins = rows.groupBy("conv_id", "twin").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1")
    flagged = rows.drop("text").join(twins.drop("n"), ["conv_id", "twin"], "left") \
        .withColumn("repeated", F.expr("not blank and coalesce(place > first, false)")) \
        .withColumn("cut_off", F.expr("cut_off and not repeated"))
    known = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-")
    mark = F.when(F.expr("blank or repeated"), "x").when(F.col("cut_off"), F.translate(F.upper(known), "-", "+")).otherwise(known)
    return flagged.withColumn("mark", mark), rows.select("conv_id", "place", "role", "text")


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of ``turns`` (``conv_id, turn, role, text``).

    Returns a report and the repaired turns. The report has one row per
    conversation: ``gaps`` (turn numbers that are missing), ``blank``,
    ``duplicate`` and ``truncated`` turns (each counts by its first fault),
    ``illegal`` (neighbours whose speakers don't follow each other), ``cost``
    and ``audit``, the letters of its edits. The repaired turns are ``conv_id,
    stretch, step, role, text``, in order of ``stretch`` and ``step``; a
    conversation of which nothing stays has none.

    Turns are taken by ``turn``, nulls first, then by role and text. A null
    text is blank and a null role no known speaker. Rows without a ``conv_id``
    belong to no conversation and are left out; other columns are ignored.

    Long conversations are ordered in spans of turn numbers and searched in
    stretches of 32 turns. Only the letters of the edits come together.
    """
    flagged, rows = _marked(turns)
    stretches = staged(flagged.groupBy("conv_id", F.expr(f"place div {STRETCH}").alias("stretch")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("place", "mark"))), lambda m: m["mark"]), "").alias("marks"),
        F.min("turn").alias("low"), F.max("turn").alias("high"),
        *(F.count_if(F.col(fault)).alias(fault) for fault in ("new_turn", "blank", "repeated", "cut_off", "illegal"))
    ).withColumn("options", _options("marks", F.col("stretch") == 0)), "stretches")
    reports = stretches.groupBy("conv_id").agg(
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("new_turn"), F.lit(0)).alias("gaps"),
        F.sum("blank").alias("blank"), F.sum("repeated").alias("duplicate"), F.sum("cut_off").alias("truncated"),
        F.sum("illegal").alias("illegal"), F.sort_array(F.collect_list(F.struct("stretch", "options"))).alias("stretches"))
    reports = staged(reports.withColumn("chosen", _chosen("stretches")).drop("stretches"), "repairs")
    steps = reports.select("conv_id", F.posexplode("chosen.steps").alias("stretch", "step"))
    edited = steps.join(stretches.select("conv_id", "stretch", "marks"), ["conv_id", "stretch"], "left")
    turns_left = edited.select("conv_id", "stretch", F.posexplode(
        _turns("step.entry", "step.edits", F.coalesce("marks", F.lit("")))).alias("step", "new"))
    place = F.col("stretch") * STRETCH + F.col("new.at")
    repaired = turns_left.withColumn("place", place).join(
        rows.withColumnRenamed("role", "old_role"), ["conv_id", "place"], "left").select(
        "conv_id", "stretch", "step", F.coalesce("new.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return reports.select("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "chosen.cost", F.array_join(
        F.col("chosen.steps.edits"), "").alias("audit")), repaired
