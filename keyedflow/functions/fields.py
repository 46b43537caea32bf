"""Splitting and strict number parsing of comma-separated text, as Spark expressions.

The feeds are plain comma-separated text with no quoting. Splitting follows the
rule of Java's ``String.split(",")``: trailing empty fields are dropped, all
other empty fields are kept, an empty line is one empty field and a line made
only of commas has no fields. ``'a,,b,,'`` gives ``a``, ``''``, ``b``.

Numbers are parsed strictly: a whole number is an optional sign followed by
decimal digits and nothing else (no spaces), within signed 64 bits. Any Unicode
decimal digit counts by its value, as in Java's ``Long.parseLong``; Spark's own
cast only knows ASCII digits, so digits are mapped to ASCII first.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole number: optional sign, then one or more Unicode decimal digits.
WHOLE_CORE = r"[+-]?\p{Nd}+"
WHOLE_NUMBER_PATTERN = r"\A" + WHOLE_CORE + r"\z"

# Decimal number as Java's Double.parseDouble reads it without suffixes or hex:
# surrounding control characters and spaces, optional sign, digits with an
# optional fraction and exponent, or the words NaN and Infinity.
DECIMAL_CORE = r"[\x00-\x20]*[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)[\x00-\x20]*"
DECIMAL_NUMBER_PATTERN = r"\A" + DECIMAL_CORE + r"\z"


@lru_cache(maxsize=1)
def _digit_translation() -> tuple[str, str]:
    """All non-ASCII Unicode decimal digits and their ASCII equivalents, built from the Unicode tables."""
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.digit(ch)))
    return "".join(source), "".join(target)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split ``line`` on ``sep`` with Java's rule: drop trailing empty fields, keep the rest.

    A null line gives null (no fields); an empty line gives one empty field; a
    line made only of separators gives an empty array.
    """
    line = _col(line)
    trimmed = F.rtrim(line, F.lit(sep))
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, _quote(sep), -1))
    )


def _quote(sep: str) -> str:
    special = set(r"\.[]{}()<>*+-=!?^$|")
    return "".join("\\" + c if c in special else c for c in sep)


def ascii_digits(text: Column | str) -> Column:
    """``text`` with every Unicode decimal digit replaced by its ASCII digit."""
    source, target = _digit_translation()
    return F.translate(_col(text), source, target)


def whole_number(text: Column | str) -> Column:
    """Parse an optional sign and Unicode decimal digits into a bigint; null if malformed or outside 64 bits."""
    text = _col(text)
    return F.when(text.rlike(WHOLE_NUMBER_PATTERN), ascii_digits(text).try_cast("bigint"))


def decimal_number(text: Column | str) -> Column:
    """Parse a decimal number (sign, fraction, exponent, NaN, Infinity; outer spaces allowed) into a double."""
    text = _col(text)
    return F.when(text.rlike(DECIMAL_NUMBER_PATTERN), F.trim(text).try_cast("double"))


# The same rules in DuckDB SQL, for the expected-row statements the jobs are tested against.

def split_sql(column: str) -> str:
    """DuckDB expression splitting ``column`` on commas with the trailing-empty-field rule."""
    return (
        f"(CASE WHEN {column} = '' THEN [''] WHEN rtrim({column}, ',') = '' THEN []::VARCHAR[] "
        f"ELSE string_split(rtrim({column}, ','), ',') END)"
    )


def whole_number_sql(text: str) -> str:
    """DuckDB expression parsing a whole number like ``whole_number``; null when malformed."""
    source, target = _digit_translation()
    return (
        f"(CASE WHEN regexp_full_match({text}, '[+-]?\\p{{Nd}}+') "
        f"THEN TRY_CAST(translate({text}, '{source}', '{target}') AS BIGINT) END)"
    )


def decimal_number_sql(text: str) -> str:
    """DuckDB expression parsing a decimal number like ``decimal_number``; null when malformed."""
    pattern = DECIMAL_CORE
    return f"(CASE WHEN regexp_full_match({text}, '{pattern}') THEN TRY_CAST(trim({text}) AS DOUBLE) END)"
