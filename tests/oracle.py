"""Comparing a job's rows with a DuckDB statement over the same tables, as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = [
    "reading_lines", "item_lines", "delivery_lines", "text_lines", "keyword_lines", "messages",
    "archived_messages",
    "members", "member_cities", "age_entries", "events", "documents",
]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.12g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return _norm(v.tolist())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def rows(records) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in records)


def spark_rows(df) -> Counter:
    return rows([tuple(r) for r in df.collect()])


def sql_rows(con, sql: str) -> Counter:
    return rows(con.execute(sql).fetchall())


def assert_same(got: Counter, want: Counter, limit: int = 5) -> None:
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:limit]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:limit]}"
    )
