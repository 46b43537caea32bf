"""Schema-driven parsing of comma-separated lines into typed columns.

A line layout is a list of ``(name, kind)`` fields where kind is ``whole``
(64-bit whole number), ``decimal`` (double) or ``text`` (the field as is). A
line is ``ok`` when it has at least as many fields as the layout (extra fields
are ignored) and every field parses; an empty line is ``empty``; anything else
is ``invalid``. Parsed columns are null unless the line is ``ok``.

Validity is decided by one regular expression over the whole line, built from
the layout, plus the 64-bit range check of whole numbers; fields are then cut
with a single split. Filters on the status therefore cost one match per line
even after the optimizer pushes them below the projection.

Invalid lines are kept apart in a quarantine table rather than failing the job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyedflow.functions.fields import DECIMAL_CORE, WHOLE_CORE, ascii_digits

# Pattern of one field of each kind; a field never holds a comma.
FIELD_PATTERNS = {
    "whole": WHOLE_CORE,
    "decimal": DECIMAL_CORE,
    "text": "[^,]*",
}


def line_pattern(layout: Sequence[tuple[str, str]]) -> str:
    """Regex a line (with trailing commas removed) matches when its first fields fit ``layout``."""
    body = ",".join(FIELD_PATTERNS[kind] for _, kind in layout)
    return r"(?s)\A" + body + r"(?:,.*)?\z"


def _field_values(text: Column, layout: Sequence[tuple[str, str]]) -> tuple[dict[str, Column], Column]:
    """Parsed field expressions and the validity test of a line, as independent expressions.

    Each expression is computed without reference to the others, so the
    optimizer never has to inline one conditional expression into another.
    """
    trimmed = F.rtrim(text, F.lit(","))
    fields = F.split(trimmed, ",", -1)
    values = {}
    for i, (name, kind) in enumerate(layout):
        raw = F.get(fields, i)
        if kind == "whole":
            values[name] = ascii_digits(raw).try_cast("bigint")
        elif kind == "decimal":
            values[name] = F.trim(raw).try_cast("double")
        else:
            values[name] = raw
    ok = trimmed.rlike(line_pattern(layout))
    for name, kind in layout:
        if kind == "whole":
            ok = ok & values[name].isNotNull()
    return values, ok


def parse_valid(df: DataFrame, layout: Sequence[tuple[str, str]], line: str = "line") -> DataFrame:
    """Keep the ``ok`` lines of column ``line`` and add their parsed fields."""
    values, ok = _field_values(F.col(line), layout)
    return df.where(ok).withColumns(values)


def parse_lines(
    df: DataFrame,
    layout: Sequence[tuple[str, str]],
    line: str = "line",
    status: str = "status",
) -> DataFrame:
    """Add the parsed fields of column ``line`` (null unless ``ok``) and ``status``: ``ok``, ``empty`` or ``invalid``."""
    text = F.col(line)
    values, ok = _field_values(text, layout)
    state = F.when(text == F.lit(""), F.lit("empty")).when(ok, F.lit("ok")).otherwise(F.lit("invalid"))
    with_status = df.withColumn(status, state)
    is_ok = F.col(status) == F.lit("ok")
    return with_status.withColumns({name: F.when(is_ok, expr) for name, expr in values.items()})


def write_quarantine(df: DataFrame, condition: Column, columns: Sequence[str], path: str) -> None:
    """Write the rows meeting ``condition`` (the bad lines) to a new Parquet table at ``path``."""
    df.where(condition).select(*columns).write.mode("errorifexists").parquet(path)


# Layouts of the feeds.
READING_LAYOUT = [("key", "whole"), ("value", "whole")]
ITEM_LAYOUT = [("order_id", "whole"), ("product_name", "text"), ("price", "decimal")]
DELIVERY_LAYOUT = [("order_id", "whole"), ("order_date", "text"), ("address", "text")]
KEYWORD_LAYOUT = [("name", "text"), ("keyword", "text")]
