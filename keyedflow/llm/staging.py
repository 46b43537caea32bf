"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keyedflow.session import work_dir


def staged(df: DataFrame, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    This cuts the lineage, so later steps neither recompute ``df`` nor depend
    on the executors that made it. ``compression`` names a Parquet codec other
    than the session's.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)
