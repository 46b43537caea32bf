"""Order-aware running aggregates that stay balanced when one key holds most rows.

A per-key running total is usually written as a window partitioned by the key.
That puts every row of a key into one task, and a key holding a third of a
100 TB feed would then run in a single task. These operators cut each key's
rows into buckets of a monotone function of the order column (for example
``line_id div span``), so one window partition is one ``(key, bucket)``:

1. per ``(key, bucket)`` totals are pre-aggregated map-side (one small shuffle);
2. a scan over the small totals table gives each bucket the aggregate of all
   earlier buckets of its key (its carry);
3. every bucket gets its carry as one leading virtual row, and a window over
   ``(key, bucket)`` computes the running values; virtual rows are then dropped.

The large input is shuffled by ``(key, bucket)``; only the small carry table
is joined back (or, beside running text, enters as leading rows). Of running
text only the length is carried; see ``texts_so_far``. The totals
table has at most one row per ``(key, bucket)``, and the hot key contributes
only ``rows / span`` of them. With no keys (one global order) the carry scan
runs in one task over the span table, one row per span.

The order columns must be unique within a key, and the bucket expression must
never decrease along that order. The ``last`` and ``previous`` kinds compare
rows by the order columns as values, so their order columns are ascending
(negate a column to walk backwards).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_kf_bucket"
VIRTUAL = "_kf_virtual"
PLACE = "_kf_place"
# Rows of a long running text are dealt out by these steps of its length (in characters) to so many shares at most.
# Each share gets one copy of the text.
TEXT_STEP = 1 << 13
TEXT_SHARES = 32

# Kinds of running aggregate: how a bucket total is formed, how earlier buckets
# combine into a carry, and how rows combine in the running window.
_KINDS = ("count", "sum", "max", "max_before", "min", "last", "previous", "concat")


OVERFLOW = "a running total leaves the signed 64-bit range"


def to_long(total: Column) -> Column:
    """An exact whole-number total as bigint; fails outside the signed 64-bit range, whatever the ANSI setting."""
    outside = (total > F.lit((1 << 63) - 1)) | (total < F.lit(-(1 << 63)).cast("decimal(20,0)"))
    return F.when(outside, F.raise_error(F.lit(OVERFLOW)).cast("bigint")).otherwise(total.cast("bigint"))


def checked_sum(v: Column) -> Column:
    """Sum of ``v`` that fails only if the total itself leaves 64 bits, however the rows are split."""
    return to_long(F.sum(v.cast("decimal(20,0)")))


def _as_cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    aggs: Mapping[str, tuple[str, Column | str | None]],
    separator: str = " and ",
) -> DataFrame:
    """Add one column per entry of ``aggs`` holding the running aggregate up to and including the row.

    ``aggs`` maps an output name to ``(kind, value)`` where kind is one of
    ``count`` (rows so far; value ignored), ``sum``, ``max``, ``max_before``
    (maximum over the key's earlier rows only), ``min``, ``last``
    (latest non-null value), ``previous`` (the value of the key's preceding
    row, null for its first row; the only kind that excludes the row itself) or
    ``concat`` (non-null values so far as text joined by ``separator``). Sums
    fail when a total leaves the signed 64-bit range, whatever the session's
    ANSI setting.

    ``concat`` output grows with the square of a key's row count; what is
    shuffled for it does not (see ``texts_so_far``).
    """
    keys = list(keys)
    order_cols = _as_cols(order)
    for kind, _ in aggs.values():
        if kind not in _KINDS:
            raise ValueError(f"unknown running aggregate kind {kind!r}")
    if all(kind != "concat" for kind, _ in aggs.values()):
        return _running_with_carry_join(df, keys, order_cols, bucket, aggs)
    return _running_with_leading_rows(df, keys, order_cols, bucket, aggs, separator)


def _exact_value(kind: str, value: Column | str | None) -> Column:
    """The value a running aggregate works on; sums take decimals, so only their results can leave 64 bits."""
    if kind == "count":
        return F.lit(1).cast("bigint")
    column = F.col(value) if isinstance(value, str) else value
    return column.cast("decimal(20,0)") if kind == "sum" else column


def _running_with_carry_join(
    df: DataFrame,
    keys: list[str],
    order_cols: list[Column],
    bucket: Column,
    aggs: Mapping[str, tuple[str, Column | str | None]],
) -> DataFrame:
    """Running aggregates that shuffle the input's rows once.

    Totals per ``(key, bucket)`` are aggregated where the rows are read, so
    only totals move. The rows are hash-placed by ``(key, bucket)`` for the
    windows computing each row's aggregate within its bucket. The small table
    of carries is joined back on ``(key, bucket)`` and combined.
    """
    value_names = {name: f"_kf_v_{i}" for i, name in enumerate(aggs)}
    values = {
        value_names[name]: _exact_value(kind, value) for name, (kind, value) in aggs.items()
    }
    part = keys + [BUCKET]
    data = df.withColumns({BUCKET: bucket, **values})
    placed = data.repartition(*part)

    order_struct = F.struct(*order_cols)
    totals_exprs = []
    for name, (kind, _) in aggs.items():
        v = F.col(value_names[name])
        total = {
            "count": lambda: F.sum(v),
            "sum": lambda: F.sum(v),
            "max": lambda: F.max(v),
            "max_before": lambda: F.max(v),
            "min": lambda: F.min(v),
            "last": lambda: F.max_by(v, F.when(v.isNotNull(), order_struct)),
            "previous": lambda: F.max_by(v, order_struct),
        }[kind]()
        totals_exprs.append(total.alias(value_names[name]))
    totals = data.groupBy(*part).agg(*totals_exprs)

    w_before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for name, (kind, _) in aggs.items():
        v = F.col(value_names[name])
        c = {
            "count": lambda: F.sum(v).over(w_before),
            "sum": lambda: F.sum(v).over(w_before),
            "max": lambda: F.max(v).over(w_before),
            "max_before": lambda: F.max(v).over(w_before),
            "min": lambda: F.min(v).over(w_before),
            "last": lambda: F.last(v, ignorenulls=True).over(w_before),
            "previous": lambda: F.lag(v, 1).over(Window.partitionBy(*keys).orderBy(BUCKET)),
        }[kind]()
        carry_cols.append(c.alias(f"_kf_c_{value_names[name]}"))
    # A key's first bucket has nothing to take over, so keys within one bucket need no carry.
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(BUCKET))
    carry = totals.select(*part, *carry_cols, place.alias("_kf_place")).where("_kf_place > 1").drop("_kf_place")

    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    w_upto = w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    locals_ = {"_kf_first": F.row_number().over(w_local) == 1}
    for name, (kind, _) in aggs.items():
        v = F.col(value_names[name])
        locals_[f"_kf_l_{value_names[name]}"] = {
            "count": lambda: F.sum(v).over(w_upto),
            "sum": lambda: F.sum(v).over(w_upto),
            "max": lambda: F.max(v).over(w_upto),
            "max_before": lambda: F.max(v).over(w_local.rowsBetween(Window.unboundedPreceding, -1)),
            "min": lambda: F.min(v).over(w_upto),
            "last": lambda: F.last(v, ignorenulls=True).over(w_upto),
            "previous": lambda: F.lag(v, 1).over(w_local),
        }[kind]()
    local = placed.withColumns(locals_)

    joined = local.join(carry, part, "left")
    outs = {}
    for name, (kind, _) in aggs.items():
        lo = F.col(f"_kf_l_{value_names[name]}")
        ca = F.col(f"_kf_c_{value_names[name]}")
        outs[name] = {
            "count": lambda: lo + F.coalesce(ca, F.lit(0)),
            "sum": lambda: to_long(F.coalesce(lo + ca, lo, ca)),
            "max": lambda: F.greatest(lo, ca),
            "max_before": lambda: F.greatest(lo, ca),
            "min": lambda: F.least(lo, ca),
            "last": lambda: F.coalesce(lo, ca),
            "previous": lambda: F.when(F.col("_kf_first"), ca).otherwise(lo),
        }[kind]()
    helpers = [BUCKET, "_kf_first", *value_names.values()]
    helpers += [f"_kf_l_{n}" for n in value_names.values()] + [f"_kf_c_{n}" for n in value_names.values()]
    return joined.withColumns(outs).drop(*helpers)


def _running_with_leading_rows(
    df: DataFrame,
    keys: list[str],
    order_cols: list[Column],
    bucket: Column,
    aggs: Mapping[str, tuple[str, Column | str | None]],
    separator: str,
) -> DataFrame:
    """Running aggregates where each bucket's carry enters its window as one leading virtual row."""
    value_names = {name: f"_kf_v_{i}" for i, name in enumerate(aggs)}
    values, pieces = {}, {}
    for name, (kind, value) in aggs.items():
        if kind == "count":
            values[value_names[name]] = F.lit(1).cast("bigint")
        elif kind == "concat":
            text = (F.col(value) if isinstance(value, str) else value).cast("string")
            values[value_names[name]] = text_length(text, separator)
            pieces[name] = f"{value_names[name]}_piece"
            values[pieces[name]] = text
        else:
            values[value_names[name]] = _exact_value(kind, value)
    data = df.withColumns({BUCKET: bucket, VIRTUAL: F.lit(1), **values})
    part = keys + [BUCKET]

    # 1. Per-bucket totals, partially aggregated before the shuffle.
    order_struct = F.struct(*order_cols)
    total_exprs = []
    for name, (kind, _) in aggs.items():
        v = F.col(value_names[name])
        if kind in ("count", "sum", "concat"):
            total = F.sum(v)
        elif kind in ("max", "max_before"):
            total = F.max(v)
        elif kind == "min":
            total = F.min(v)
        elif kind == "last":
            total = F.max_by(v, F.when(v.isNotNull(), order_struct))
        else:
            total = F.max_by(v, order_struct)
        total_exprs.append(total.alias(value_names[name]))
    totals = data.groupBy(*part).agg(*total_exprs)

    # 2. Carry: the aggregate over all earlier buckets of the key.
    w_before = Window.partitionBy(*keys).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry_exprs = []
    for name, (kind, _) in aggs.items():
        v = F.col(value_names[name])
        if kind in ("count", "sum", "concat"):
            c = F.sum(v).over(w_before)
        elif kind in ("max", "max_before"):
            c = F.max(v).over(w_before)
        elif kind == "min":
            c = F.min(v).over(w_before)
        elif kind == "last":
            c = F.last(v, ignorenulls=True).over(w_before)
        else:
            c = F.lag(v, 1).over(Window.partitionBy(*keys).orderBy(BUCKET))
        carry_exprs.append(c.alias(value_names[name]))
    carry = totals.select(*part, *carry_exprs).withColumn(VIRTUAL, F.lit(0))

    # 3. Running window per (key, bucket), the carry entering as a leading virtual row.
    merged = data.unionByName(carry, allowMissingColumns=True)
    w_ordered = Window.partitionBy(*part).orderBy(F.col(VIRTUAL).asc(), *order_cols)
    w_run = w_ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    outs = {}
    for name, (kind, _) in aggs.items():
        v = F.col(value_names[name])
        if kind in ("count", "concat"):
            outs[name] = F.coalesce(F.sum(v).over(w_run), F.lit(0))
        elif kind == "sum":
            outs[name] = to_long(F.sum(v).over(w_run))
        elif kind == "max":
            outs[name] = F.max(v).over(w_run)
        elif kind == "max_before":
            outs[name] = F.max(v).over(w_ordered.rowsBetween(Window.unboundedPreceding, -1))
        elif kind == "min":
            outs[name] = F.min(v).over(w_run)
        elif kind == "last":
            outs[name] = F.last(v, ignorenulls=True).over(w_run)
        else:
            outs[name] = F.lag(v, 1).over(w_ordered)
    result = merged.withColumns(outs).where(F.col(VIRTUAL) == 1).drop(BUCKET, VIRTUAL, *value_names.values())

    # 4. The text itself, from the length it has at each row.
    for name, piece in pieces.items():
        result = texts_so_far(result, keys, piece, name, separator).drop(piece)
    return result


def text_length(piece: Column, separator: str) -> Column:
    """What ``piece`` adds to the length of a running text, its separator included."""
    return (F.length(piece) + F.lit(len(separator))).cast("bigint")


def texts_so_far(rows: DataFrame, keys: Sequence[str], piece: str, length: str, separator: str) -> DataFrame:
    """Replace each row's running ``length`` by the text of its key's pieces so far, joined by ``separator``.

    ``length`` is the running total of ``text_length(piece)``. The pieces of a
    key are put together once, and every row takes its prefix of that text.
    The rows of a long text are dealt to several tasks, each with one copy of
    it. The number of copies is bounded, so what is shuffled grows with the
    pieces and not, as the result does, with the square of a key's rows.
    """
    def joined(order: str, text: str) -> Column:
        pairs = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(text).alias("t"))))
        return F.array_join(F.transform(pairs, lambda pair: pair["t"]), separator)

    def place(share: Column) -> Column:
        # As one struct, null keys are equal too.
        return F.struct(*keys, share.alias("share"))

    step = F.expr(f"`{length}` div {TEXT_STEP}")
    whole = rows.where(F.col(piece).isNotNull()).select(*keys, piece, length, step.alias("_kf_step")) \
        .groupBy(*keys, "_kf_step").agg(joined(length, piece).alias("_kf_text")) \
        .groupBy(*keys).agg(joined("_kf_step", "_kf_text").alias("_kf_text"), F.max("_kf_step").alias("_kf_step"))
    shares = F.sequence(F.lit(0).cast("bigint"), F.least(F.col("_kf_step"), F.lit(TEXT_SHARES - 1).cast("bigint")))
    copies = whole.withColumn("_kf_share", F.explode(shares)).select(place(F.col("_kf_share")).alias(PLACE), "_kf_text")
    placed = rows.withColumn(PLACE, place(F.pmod(step, F.lit(TEXT_SHARES).cast("bigint"))))
    prefix = F.substring(F.col("_kf_text"), F.lit(1), (F.col(length) - F.lit(len(separator))).cast("int"))
    # A merge join can spill; the copies may be far larger than the table they come from suggests.
    return placed.join(copies.hint("merge"), PLACE, "left") \
        .withColumn(length, F.coalesce(prefix, F.lit(""))).drop(PLACE, "_kf_text")


def positions(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    bucket: Column,
    name: str = "position",
) -> DataFrame:
    """Number each key's rows 1, 2, 3, ... in ``order`` (a global numbering when ``keys`` is empty)."""
    return running_aggregates(df, keys, order, bucket, {name: ("count", None)})


def count_windows(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    bucket: Column,
    value: str,
    size: int = 3,
    last_of: str | None = None,
) -> DataFrame:
    """Group each key's rows, in order, into consecutive windows of ``size`` rows.

    Returns one row per complete window: ``key``, ``window_no`` (from 1),
    ``window_sum`` as an exact decimal, and, when ``last_of`` names a column,
    that column's value at the window's last row. An unfinished last window
    gives no row.
    """
    numbered = positions(df, [key], order, bucket, name="_kf_pos")
    win = numbered.withColumn("window_no", F.expr("(_kf_pos - 1) div {} + 1".format(int(size))))
    aggs = [
        F.count(F.lit(1)).alias("_kf_n"),
        F.sum(F.col(value).cast("decimal(38,0)")).alias("window_sum"),
    ]
    if last_of:
        aggs.append(F.max_by(F.col(last_of), F.col("_kf_pos")).alias(last_of))
    grouped = win.groupBy(key, "window_no").agg(*aggs)
    return grouped.where(F.col("_kf_n") == size).drop("_kf_n")


def window_average(window_sum: str, size: int, truncate: bool) -> Column:
    """Average of a window from its exact sum column: truncated toward zero, or the exact mean, as a double."""
    if truncate:
        return F.expr(f"cast(`{window_sum}` div {int(size)} as double)")
    # 18 fraction digits keep the quotient exact enough to round to the nearest double.
    return (F.col(window_sum).cast("decimal(38,18)") / F.lit(size).cast("decimal(10,0)")).cast("double")
