"""Running stream queries to the end of their available input, with exactly-once table output.

* ``append_to_table`` lands a stream in an append-only Parquet table. The file
  sink records each committed micro-batch in the table's metadata log, so a
  restart from the checkpoint never lands a batch twice.
* ``for_each_batch_table`` hands every micro-batch to a function that writes
  it (or anything derived from it) to ``<table>/batch_id=<n>`` with overwrite,
  so a replayed batch rewrites the same folder instead of adding rows.

Both run with the ``availableNow`` trigger by default: the query processes all
input present when it starts, in as many micro-batches as its source limits
allow, and stops; a long-running deployment passes a processing-time trigger.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def _start(writer, trigger_seconds: float | None) -> StreamingQuery:
    if trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def append_to_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    trigger_seconds: float | None = None,
    wait: bool = True,
) -> StreamingQuery:
    """Append every row of ``stream`` to the Parquet table ``table``, exactly once across restarts."""
    writer = (
        stream.writeStream.format("parquet")
        .option("path", table)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    query = _start(writer, trigger_seconds)
    if wait and not trigger_seconds:
        query.awaitTermination()
    return query


def for_each_batch_table(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    transform: Callable[[DataFrame, int], DataFrame],
    trigger_seconds: float | None = None,
    wait: bool = True,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write ``transform(batch, batch_id)`` of every micro-batch to ``<table>/batch_id=<n>``, replay-safe."""

    def write(batch: DataFrame, batch_id: int) -> None:
        transform(batch, batch_id).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).outputMode(output_mode)
    query = _start(writer, trigger_seconds)
    if wait and not trigger_seconds:
        query.awaitTermination()
    return query


def previous_version(
    session: SparkSession, table: str, batch_id: int, schema: str | None = None
) -> DataFrame | None:
    """The version of ``table`` that the micro-batch before ``batch_id`` wrote, or None for the first.

    Every micro-batch writes a version. If the last one is gone, this fails:
    an older one would silently lose totals and waiting records.
    """
    if batch_id == 0:
        return None
    reader = session.read.schema(schema) if schema else session.read
    return reader.parquet(f"{table}/version={batch_id - 1}")
