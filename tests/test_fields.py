"""Splitting, strict number parsing, line layouts and the double display form."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from keyedflow.functions.fields import decimal_number, split_fields, whole_number
from keyedflow.functions.render import format_java_double, java_double_text
from keyedflow.operators.parsing import ITEM_LAYOUT, KEYWORD_LAYOUT, READING_LAYOUT, parse_lines, parse_valid


def _one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("s"))).collect()]


def test_split_keeps_inner_and_drops_trailing_empty_fields(spark):
    cases = {
        "a,,b,,": ["a", "", "b"],
        ",a": ["", "a"],
        ",,": [],
        "": [""],
        "a,\n": ["a", "\n"],
        "you,jump": ["you", "jump"],
        " Red,red,,x": [" Red", "red", "", "x"],
        None: None,
    }
    got = _one_column(spark, list(cases), split_fields)
    assert got == list(cases.values())


def test_whole_numbers_are_strict_and_accept_unicode_digits(spark):
    cases = {
        "+5": 5, "-0": 0, "007": 7, "٣": 3, "१२": 12, "１２": 12,
        "9223372036854775807": 9223372036854775807, "-9223372036854775808": -9223372036854775808,
        "9223372036854775808": None, "99999999999999999999": None,
        " 5": None, "5 ": None, "1e3": None, "12.5": None, "+": None, "-": None, "": None,
        "0x1F": None, "abc": None, "NaN": None, None: None,
    }
    assert _one_column(spark, list(cases), whole_number) == list(cases.values())


def test_decimal_numbers_follow_the_decimal_rule(spark):
    cases = {
        " 30.0 ": 30.0, "\t2.5": 2.5, "114.4": 114.4, "1.": 1.0, ".5": 0.5, "-1.5E+07": -1.5e7,
        "1e400": math.inf, "Infinity": math.inf, "-Infinity": -math.inf,
        "1.5d": None, "inf": None, "nan": None, "0x1p3": None, "n/a": None, " assorted": None, "": None,
    }
    got = _one_column(spark, list(cases), decimal_number)
    assert got == list(cases.values())
    (nan,) = _one_column(spark, ["NaN"], decimal_number)
    assert math.isnan(nan)


def test_reading_layout(spark):
    # Dirty feed lines as the feed sends them (made up for the test).
    lines = ["7,5", "7,5,,", "7,5,x", "7,", "7", "", " 7,5", "7,5 ", "7,٣", "7,12.5", "-3,+4", "7,\n"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "line_id long, line string")
    got = {r.line: (r.key, r.value, r.status) for r in parse_lines(df, READING_LAYOUT).collect()}
    assert got == {
        "7,5": (7, 5, "ok"), "7,5,,": (7, 5, "ok"), "7,5,x": (7, 5, "ok"), "7,": (None, None, "invalid"),
        "7": (None, None, "invalid"), "": (None, None, "empty"), " 7,5": (None, None, "invalid"),
        "7,5 ": (None, None, "invalid"), "7,٣": (7, 3, "ok"), "7,12.5": (None, None, "invalid"),
        "-3,+4": (-3, 4, "ok"), "7,\n": (None, None, "invalid"),
    }
    valid = {r.line for r in parse_valid(df, READING_LAYOUT).collect()}
    assert valid == {k for k, v in got.items() if v[2] == "ok"}


def test_item_and_keyword_layouts(spark):
    items = ["58,灯笼,7.25", "9001,Öllampe XL,12", "1,a,b,8.5", "1,x,n/a", "", "1,x, 30 ", "+1,x,1e3",
             "1,x,", "1,x,2,extra", " 1,x,2"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(items)], "line_id long, line string")
    got = {r.line: (r.order_id, r.product_name, r.price, r.status) for r in parse_lines(df, ITEM_LAYOUT).collect()}
    assert got["58,灯笼,7.25"] == (58, "灯笼", 7.25, "ok")
    assert got["9001,Öllampe XL,12"] == (9001, "Öllampe XL", 12.0, "ok")
    assert got["1,a,b,8.5"][3] == "invalid"
    assert got["1,x,n/a"][3] == "invalid"
    assert got[""] == (None, None, None, "empty")
    assert got["1,x, 30 "] == (1, "x", 30.0, "ok")
    assert got["+1,x,1e3"] == (1, "x", 1000.0, "ok")
    assert got["1,x,"][3] == "invalid"
    assert got["1,x,2,extra"] == (1, "x", 2.0, "ok")
    assert got[" 1,x,2"][3] == "invalid"
    controls = ["key,red", "key,", "key", "", "Key ,a.c,x", "key,,x"]
    kdf = spark.createDataFrame([(i, v) for i, v in enumerate(controls)], "line_id long, line string")
    kgot = {r.line: (r.name, r.keyword, r.status) for r in parse_lines(kdf, KEYWORD_LAYOUT).collect()}
    assert kgot["key,red"] == ("key", "red", "ok")
    assert kgot["key,"][2] == "invalid" and kgot["key"][2] == "invalid" and kgot[""][2] == "empty"
    assert kgot["Key ,a.c,x"] == ("Key ", "a.c", "ok")
    assert kgot["key,,x"] == ("key", "", "ok")


@pytest.mark.parametrize("value,text", [
    (30.0, "30.0"), (114.4, "114.4"), (30000.0, "30000.0"), (1e7, "1.0E7"), (9999999.999, "9999999.999"),
    (0.001, "0.001"), (0.00099, "9.9E-4"), (123456789.125, "1.23456789125E8"), (-0.0, "-0.0"), (0.0, "0.0"),
    (1e23, "1.0E23"), (8.41e21, "8.41E21"), (-4.5, "-4.5"), (math.inf, "Infinity"), (-math.inf, "-Infinity"),
    (0.1 + 0.2, "0.30000000000000004"), (100.0, "100.0"), (1e-7, "1.0E-7"),
])
def test_java_double_layout_with_shortest_digits(value, text):
    assert format_java_double(value) == text


def test_java_double_text_on_executors(spark):
    df = spark.createDataFrame([(1, 30.0), (2, 1e7), (3, None), (4, float("nan")), (5, 0.00099)], "i int, d double")
    got = [r[0] for r in df.orderBy("i").select(java_double_text("d")).collect()]
    assert got == ["30.0", "1.0E7", None, "NaN", "9.9E-4"]
