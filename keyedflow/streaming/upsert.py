"""A keyed table kept current by upserting each micro-batch: the latest entry per key wins.

The table is a folder of versions, ``version=<batch id>``, each a complete
Parquet snapshot. Micro-batch ``n`` reads the newest snapshot older than
``n``, merges its own rows (keeping, per key, the row with the greatest order
value, so an older entry never replaces a newer one) and overwrites snapshot
``n``. A replayed batch rebuilds the same snapshot from the same inputs, so a
replay changes nothing; readers take the newest snapshot. The merge is a
grouped ``max_by`` and runs on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import work_dir
from keyedflow.streaming.sinks import previous_version


def merge_latest(current: DataFrame | None, batch: DataFrame, key: str, order: str, values: Sequence[str]) -> DataFrame:
    """Rows of ``current`` and ``batch`` reduced to the one with the greatest ``order`` per ``key``."""
    cols = [key, order, *values]
    rows = batch.select(*cols) if current is None else current.select(*cols).unionByName(batch.select(*cols))
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in [order, *values]]), F.col(order)).alias("r"))
    return latest.select(key, *[F.col(f"r.{c}").alias(c) for c in [order, *values]])


def latest_snapshot(spark: SparkSession, table: str) -> DataFrame:
    """The newest complete snapshot of a versioned keyed table."""
    # Lists the files without opening them.
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(table)
    return spark.read.parquet(f"{table}/version={files.agg(F.max('version')).first()[0]}")


def upsert_latest_stream(
    spark: SparkSession,
    entries: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    table: str | None = None,
    checkpoint: str | None = None,
) -> DataFrame:
    """Run the stream ``entries`` to the end of its available input, upserting into ``table``; return the table."""
    table = table or work_dir(spark, "upsert_table")
    checkpoint = checkpoint or f"{table}/_checkpoint"

    def apply(batch: DataFrame, batch_id: int) -> None:
        current = previous_version(batch.sparkSession, table, batch_id)
        merged = merge_latest(current, batch, key, order, values)
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_id}")

    query = (
        entries.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return latest_snapshot(spark, table).select(key, order, *values)
