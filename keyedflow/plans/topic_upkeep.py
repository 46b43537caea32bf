"""Keeping topics and their archive clean: retries dropped as they arrive, and the archive mended."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.control import hour_bucket
from keyedflow.session import work_dir
from keyedflow.sources.tables import read_table, stream_table

MESSAGE_SCHEMA = "topic string, partition int, offset long, msg_key string, value string, produced_at timestamp_ntz"
# Messages with equal text, which may be retries of one another.
SAME_TEXT = ["topic", "partition", "msg_key", "value"]
HOURLY_SCHEMA = ("topic string, partition int, msg_key string, value string, hour long, "
                 "earliest timestamp_ntz, latest timestamp_ntz, batch_id long")


def drop_retries(spark: SparkSession, messages: DataFrame, folder: str) -> DataFrame:
    """Pass on each message of a stream in offset order unless its text was sent within an hour of it before.

    Messages are grouped by text and clock hour. Within a group all but the
    first are retries. The first is one if an earlier message of the hour
    before or after is near enough. For this, earlier micro-batches leave the
    earliest and latest time of each group in ``<folder>/hours``, of which a
    micro-batch reads the hours around its own. Messages without a key or
    value always pass.
    """
    same_hour = [*SAME_TEXT, "hour"]
    hour = F.expr("interval '1' hour")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        keyed = batch.where("msg_key is not null and value is not null").withColumn("hour", hour_bucket("produced_at").cast("bigint"))
        groups = keyed.groupBy(*same_hour).agg(
            F.min(F.struct("offset", "produced_at")).alias("first"), F.min("produced_at").alias("earliest"),
            F.max("produced_at").alias("latest")).persist()
        groups.drop("first").write.mode("overwrite").parquet(f"{folder}/hours/batch_id={batch_id}")

        sent = F.col("first.produced_at")
        near = (F.col("earliest") <= sent + hour) & (F.col("latest") >= sent - hour)
        order = Window.partitionBy(*SAME_TEXT).orderBy("hour")

        def earlier_beside(neighbour: Callable[[str], Column]) -> Column:
            """Whether the neighbouring group has a smaller offset, and so may hold an original."""
            return (F.abs(neighbour("hour") - F.col("hour")) == 1) & (neighbour("first.offset") < F.col("first.offset"))

        unsure = groups.withColumns({"before": earlier_beside(lambda c: F.lag(c).over(order)),
                                     "after": earlier_beside(lambda c: F.lead(c).over(order))}).where("before or after")
        around = unsure.select(*SAME_TEXT, F.explode(F.array(F.col("hour") - 1, F.col("hour") + 1)).alias("hour"), "first")
        retries = around.join(keyed.withColumns({"earliest": F.col("produced_at"), "latest": F.col("produced_at")})
                              .drop("produced_at"), same_hour).where(near & (F.col("offset") < F.col("first.offset"))) \
            .select("topic", "partition", F.col("first.offset").alias("offset"))
        span = groups.agg(F.min("hour") - 1, F.max("hour") + 1).first()
        if batch_id and span[0] is not None:
            before = session.read.schema(HOURLY_SCHEMA).parquet(f"{folder}/hours") \
                .where((F.col("batch_id") < batch_id) & F.col("hour").between(*span))
            around = groups.select(*SAME_TEXT, F.explode(F.sequence(F.col("hour") - 1, F.col("hour") + 1)).alias("hour"), "first")
            retries = retries.unionByName(around.join(before, same_hour).where(near).select(
                "topic", "partition", F.col("first.offset").alias("offset")))
        firsts = groups.select("topic", "partition", "first.offset", "msg_key", "value", "first.produced_at")
        passed = firsts.join(retries, ["topic", "partition", "offset"], "left_anti").select(*batch.columns)
        passed.unionByName(batch.where("msg_key is null or value is null")) \
            .write.mode("overwrite").parquet(f"{folder}/messages/batch_id={batch_id}")
        groups.unpersist()

    query = (
        messages.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/_checkpoints/messages")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    try:
        return spark.read.schema(f"{MESSAGE_SCHEMA}, batch_id long").parquet(f"{folder}/messages").drop("batch_id")
    except AnalysisException:  # no input yet
        return spark.createDataFrame([], MESSAGE_SCHEMA)


def messages_without_retries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every message of all topics, without the copies that producers sent again within an hour."""
    return drop_retries(spark, stream_table(spark, data_dir, "messages"), folder or work_dir(spark, "retries"))


def mended_archive(messages: DataFrame, archived: DataFrame) -> DataFrame:
    """One row per topic, partition and offset of either table, with the text that the topic has.

    Offsets that the topic doesn't have keep the text stored last. Both tables
    go through one aggregation, so repeated rows are dropped before the shuffle.
    """
    text = ["msg_key", "value"]
    rows = messages.select("topic", "partition", "offset", *text, F.col("produced_at").alias("at"), F.lit(True).alias("sent")) \
        .unionByName(archived.select("topic", "partition", "offset", *text, F.col("archived_at").alias("at"), F.lit(False).alias("sent")))
    return rows.groupBy("topic", "partition", "offset").agg(
        F.max(F.struct("sent", "at", *text)).alias("best"), F.min(F.when(~F.col("sent"), F.col("at"))).alias("stored")).select(
        "topic", "partition", "offset", "best.msg_key", "best.value", F.coalesce("stored", "best.at").alias("archived_at"))


def replace_archive(mended: DataFrame, archive: str) -> None:
    """Write a new version of a stored archive. Readers see it once it is complete."""
    spark = mended.sparkSession
    version = (_current_version(spark, archive) or 0) + 1
    mended.write.mode("overwrite").parquet(f"{archive}/version={version}")
    spark.range(1).select(F.lit(version).alias("version")).write.mode("append").parquet(f"{archive}/complete")


def _current_version(spark: SparkSession, archive: str) -> int | None:
    try:
        return spark.read.schema("version int").parquet(f"{archive}/complete").agg(F.max("version")).first()[0]
    except AnalysisException:  # no version yet
        return None


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """The latest complete version of a stored archive."""
    return spark.read.parquet(f"{archive}/version={_current_version(spark, archive)}")


def archive_repair(spark: SparkSession, data_dir: str, archive: str | None = None) -> DataFrame:
    """Store and return the message archive with every message once and unchanged."""
    archive = archive or work_dir(spark, "archive")
    replace_archive(mended_archive(read_table(spark, data_dir, "messages"), read_table(spark, data_dir, "archived_messages")), archive)
    return read_archive(spark, archive)


# Expected rows as DuckDB SQL.
MESSAGES_WITHOUT_RETRIES_SQL = """SELECT topic, partition, "offset", msg_key, value, produced_at FROM messages m
WHERE NOT EXISTS (
  FROM messages o WHERE o.topic = m.topic AND o.partition = m.partition AND o.msg_key = m.msg_key AND o.value = m.value
    AND o."offset" < m."offset" AND o.produced_at BETWEEN m.produced_at - INTERVAL 1 HOUR AND m.produced_at + INTERVAL 1 HOUR)"""

ARCHIVE_REPAIR_SQL = """WITH stored AS (
  SELECT topic, partition, "offset", min(archived_at) AS archived_at
  FROM archived_messages GROUP BY ALL),
latest AS (
  SELECT * FROM archived_messages
  QUALIFY row_number() OVER (PARTITION BY topic, partition, "offset"
                             ORDER BY archived_at DESC, msg_key DESC NULLS LAST, value DESC NULLS LAST) = 1)
SELECT topic, partition, "offset", CASE WHEN m.produced_at IS NULL THEN l.msg_key ELSE m.msg_key END AS msg_key,
       CASE WHEN m.produced_at IS NULL THEN l.value ELSE m.value END AS value,
       coalesce(s.archived_at, m.produced_at) AS archived_at
FROM messages m FULL JOIN stored s USING (topic, partition, "offset") LEFT JOIN latest l USING (topic, partition, "offset")"""
