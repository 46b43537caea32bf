"""Pushing values onto the head of named lists, restartably and without double pushes.

A stream is delivered micro-batch by micro-batch, to one of two places:

* ``list_table`` appends the entries to a table in a folder named by batch id. A
  replayed micro-batch overwrites its own folder, and ``read_lists`` gives every
  entry its position from the head of its list.
* ``list_service`` pushes to a service with a command like Redis's ``LPUSH``,
  through a client made in each task. A task sends its entries in chunks, each
  in one transaction with a marker; a replay makes the same chunks and skips
  those whose marker is there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import batched
from typing import Protocol

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyedflow.operators.ordered import positions

Push = Callable[[DataFrame, int], None]

# Entries that a task sends to a list service in one transaction.
CHUNK = 10_000
# One task numbers about so many positions of a source partition.
OFFSET_SPAN = 1 << 20


class ListClient(Protocol):
    """What the push needs from a list service."""

    def applied(self, marker: str) -> bool: ...

    def push(self, marker: str, entries: list[Row]) -> None:
        """Push every entry's value onto the head of its list, in order, together with ``marker``."""

    def close(self) -> None: ...


def list_table(table: str) -> Push:
    """Deliver to the table ``table``, which ``read_lists`` reads."""
    def push(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    return push


def list_service(
    client_factory: Callable[[], ListClient], name: str, list_col: str, order: Sequence[str],
    partitions: int = 8, chunk: int = CHUNK,
) -> Push:
    """Deliver to a list service; ``name`` tells this delivery's markers from those of others.

    ``order`` starts with the source partition column, then the position
    within it (for a topic: partition, offset), and is unique. A list's values
    of one source partition are pushed in order by one task.
    """
    def push(batch: DataFrame, batch_id: int) -> None:
        placed = batch.repartition(partitions, list_col, order[0]).sortWithinPartitions(list_col, *order) \
            .withColumn("_kf_task", F.spark_partition_id())

        def push_partition(rows: Iterator[Row]) -> None:
            client = client_factory()
            try:
                for number, entries in enumerate(batched(rows, chunk)):
                    marker = f"{name}-{batch_id}-{entries[0]['_kf_task']}-{number}"
                    if not client.applied(marker):
                        client.push(marker, list(entries))
            finally:
                client.close()

        placed.foreachPartition(push_partition)

    return push


def deliver_to_lists(
    stream: DataFrame, push: Push, checkpoint: str, trigger_seconds: float | None = None
) -> StreamingQuery:
    """Push every micro-batch of ``stream``; the checkpoint keeps source positions.

    With ``trigger_seconds`` the query runs on, committing every few seconds,
    and is returned running; without it the query consumes the available input
    and stops.
    """
    writer = stream.writeStream.foreachBatch(push).option("checkpointLocation", checkpoint)
    if trigger_seconds:
        return writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def read_lists(spark: SparkSession, table: str, entry_schema: str, span: int = OFFSET_SPAN) -> DataFrame:
    """Entries of a ``list_table`` with their ``position`` from the head of their list (1 = newest).

    ``entry_schema`` has ``list_name``, ``partition`` and ``offset``. Later
    micro-batches are nearer to the head, and so are higher offsets of one
    partition. Positions are counted over spans of offsets, so one long list is
    numbered by many tasks.
    """
    entries = spark.read.schema(f"{entry_schema}, batch_id long").parquet(table)
    newest_first = [-F.col("batch_id"), -F.col("partition"), -F.col("offset")]
    spans = F.struct(newest_first[0].alias("b"), newest_first[1].alias("p"),
                     F.floor(newest_first[2] / F.lit(span)).alias("o"))
    return positions(entries, ["list_name"], newest_first, spans, name="position").drop("batch_id")
