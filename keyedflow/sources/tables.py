"""Reading the input tables, as batch DataFrames or as file streams.

Every table is a Parquet file or folder named ``<name>.parquet`` inside a data
folder. Batch reads select only the columns a job needs, so Parquet pruning and
filter pushdown reach the scan. Stream reads take a declared schema (a file
stream never infers one) and watch the data folder for that table's files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from keyedflow.session import work_dir

# Declared schemas of the feed tables, so streams never infer them.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "reading_lines": T.StructType([
        T.StructField("line_id", T.LongType(), False),
        T.StructField("sent_at", T.TimestampNTZType(), True),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "item_lines": T.StructType([
        T.StructField("line_id", T.LongType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "delivery_lines": T.StructType([
        T.StructField("line_id", T.LongType(), False),
        T.StructField("source", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "text_lines": T.StructType([
        T.StructField("line_id", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "keyword_lines": T.StructType([
        T.StructField("line_id", T.LongType(), False),
        T.StructField("arrived_at", T.TimestampNTZType(), False),
        T.StructField("line", T.StringType(), False),
    ]),
    "messages": T.StructType([
        T.StructField("topic", T.StringType(), False),
        T.StructField("partition", T.IntegerType(), False),
        T.StructField("offset", T.LongType(), False),
        T.StructField("msg_key", T.StringType(), True),
        T.StructField("value", T.StringType(), True),
        T.StructField("produced_at", T.TimestampNTZType(), False),
    ]),
    "age_entries": T.StructType([
        T.StructField("entry_id", T.LongType(), False),
        T.StructField("name", T.StringType(), True),
        T.StructField("age", T.IntegerType(), True),
    ]),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder for intermediate tables and read it back, so that later steps don't compute it again."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` as a file stream with a declared schema.

    The table's files are picked up as they appear; with ``availableNow`` the
    query ends once all present files are consumed.
    """
    schema = schema or FEED_SCHEMAS[name]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(data_dir, name)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir) if _is_file(spark, path) \
        else reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is one local Parquet file rather than a folder of part files."""
    if path.startswith("file:"):
        path = path[len("file:"):]
    elif "://" in path:
        return False
    return os.path.isfile(path)
