"""Jobs over topic messages (``messages``: topic, partition, offset, key, value, producer time)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.fields import whole_number, whole_number_sql
from keyedflow.operators import ordered
from keyedflow.session import work_dir
from keyedflow.sources.tables import read_table, stream_table
from keyedflow.sources.topics import decode_records, kafka_records
from keyedflow.streaming.lists import deliver_to_lists, list_table, read_lists
from keyedflow.streaming.sinks import append_to_table

METER_TOPIC = "meter-feed"
# Constant list key the delivery job tags every message with.
DELIVERY_LIST = "b"
# The delivery saves its positions this often.
CHECKPOINT_SECONDS = 5


def read_message_topic(spark: SparkSession, data_dir: str, topic: str = METER_TOPIC) -> DataFrame:
    """Every message of ``topic``: partition, offset and the value text unchanged."""
    msgs = read_table(spark, data_dir, "messages", "topic", "partition", "offset", "value")
    return msgs.where(F.col("topic") == topic).select("partition", "offset", "value")


def land_message_topic(
    spark: SparkSession, data_dir: str, folder: str | None = None, topic: str = METER_TOPIC
) -> DataFrame:
    """Land every message of ``topic`` once, from the earliest offset; a later run on ``folder`` goes on from there."""
    folder = folder or work_dir(spark, "topic")
    msgs = stream_table(spark, data_dir, "messages").where(F.col("topic") == topic)
    append_to_table(msgs.select("partition", "offset", "value"), f"{folder}/messages", f"{folder}/_checkpoints/messages")
    return spark.read.schema("partition int, offset long, value string").parquet(f"{folder}/messages")


def even_counter_messages(spark: SparkSession, data_dir: str, topic: str = METER_TOPIC) -> DataFrame:
    """Messages of ``topic`` whose value is an even whole number, tagged with the constant list key."""
    msgs = read_message_topic(spark, data_dir, topic).withColumn("number", whole_number("value"))
    even = msgs.where(F.col("number").isNotNull() & (F.col("number") % 2 == 0))
    return even.select("partition", "offset", F.lit(DELIVERY_LIST).alias("tag"), "number")


def message_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and message key: messages, null values, distinct values and producer time range."""
    msgs = read_table(spark, data_dir, "messages", "topic", "msg_key", "value", "produced_at")
    return msgs.groupBy("topic", "msg_key").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("value").isNull()).alias("null_values"),
        F.count_distinct("value").alias("distinct_values"),
        F.min("produced_at").alias("first_produced_at"),
        F.max("produced_at").alias("last_produced_at"),
    )


def message_retry_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic, key and value stored at more than one offset (producer retries), with the copy count."""
    msgs = read_table(spark, data_dir, "messages", "topic", "msg_key", "value")
    keyed = msgs.where(F.col("msg_key").isNotNull() & F.col("value").isNotNull())
    counted = keyed.groupBy("topic", "msg_key", "value").agg(F.count(F.lit(1)).alias("copies"))
    return counted.where(F.col("copies") >= 2)


ENTRY_SCHEMA = "list_name string, partition int, offset long, value string"


def _tagged_values(spark: SparkSession, data_dir: str, list_name: Column) -> DataFrame:
    """Stream of the meter feed's values with the list each goes to; null values and lists are left out."""
    msgs = stream_table(spark, data_dir, "messages").where(F.col("topic") == METER_TOPIC)
    return msgs.select(list_name.alias("list_name"), "partition", "offset", "value").where(
        "list_name is not null and value is not null")


def message_list_delivery(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Push every meter-feed value onto the head of list 'b', from the earliest offset, restartably.

    Positions are saved every few seconds until the whole topic is delivered.
    Null values are skipped; the result lists each entry with its position
    from the head of the list.
    """
    folder = folder or work_dir(spark, "list_delivery")
    query = deliver_to_lists(_tagged_values(spark, data_dir, F.lit(DELIVERY_LIST)), list_table(f"{folder}/lists"),
                             f"{folder}/_checkpoints/lists", CHECKPOINT_SECONDS)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    return read_lists(spark, f"{folder}/lists", ENTRY_SCHEMA)


def message_lists_by_key(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Push each meter-feed value onto the head of the list named by its message key, restartably."""
    folder = folder or work_dir(spark, "lists_by_key")
    deliver_to_lists(_tagged_values(spark, data_dir, F.col("msg_key")), list_table(f"{folder}/lists"),
                     f"{folder}/_checkpoints/lists")
    return read_lists(spark, f"{folder}/lists", ENTRY_SCHEMA)


def message_publish(spark: SparkSession, data_dir: str, topic_folder: str | None = None) -> DataFrame:
    """Publish every reading line as a message keyed by its text before the first comma; return what landed.

    The records take Kafka's sink layout with the line_id as a header. With
    no broker to reach, they are written to a topic folder (a failed write
    fails the job) and read back; ``keyedflow.sources.topics.publish`` sends
    the same records to a broker with acknowledgement from all replicas.
    """
    lines = read_table(spark, data_dir, "reading_lines", "line_id", "line")
    records = kafka_records(
        lines, F.substring_index(F.col("line"), ",", 1), F.col("line"), {"line_id": F.col("line_id")}
    )
    target = topic_folder or work_dir(spark, "reading_topic")
    records.write.mode("errorifexists").parquet(target)
    landed = decode_records(spark.read.parquet(target))
    return landed.select(
        F.col("headers")["line_id"].cast("bigint").alias("line_id"), "msg_key", "value"
    )


def meter_daily_usage(spark: SparkSession, data_dir: str, topic: str = METER_TOPIC) -> DataFrame:
    """Greatest counter of every meter and day, and by how much it exceeds that of all earlier days.

    Fails if a usage leaves the signed 64-bit range.
    """
    msgs = read_table(spark, data_dir, "messages", "topic", "msg_key", "value", "produced_at") \
        .where((F.col("topic") == topic) & F.col("msg_key").isNotNull()).withColumn("number", whole_number("value"))
    # One row per meter and day goes into the window.
    daily = msgs.where("number is not null").groupBy("msg_key", F.to_date("produced_at").alias("day")) \
        .agg(F.max("number").alias("counter"))
    before = F.max("counter").over(Window.partitionBy("msg_key").orderBy("day").rowsBetween(
        Window.unboundedPreceding, -1)).cast("decimal(20,0)")
    rise = F.when(before.isNotNull(), F.greatest(F.col("counter") - before, F.lit(0)))
    return daily.select("msg_key", "day", "counter", ordered.to_long(rise).alias("used"))


def message_offset_gaps(spark: SparkSession, data_dir: str, span: int = 1 << 22) -> DataFrame:
    """Runs of offsets missing between the first and last stored one of each topic partition of the archive."""
    stored = read_table(spark, data_dir, "archived_messages", "topic", "partition", "offset").distinct()
    after = ordered.running_aggregates(stored, ["topic", "partition"], ["offset"], F.floor(F.col("offset") / span),
                                       {"before": ("previous", "offset")})
    return after.where("offset - before > 1").select(
        "topic", "partition", (F.col("before") + 1).alias("first_missing"), (F.col("offset") - 1).alias("last_missing"),
        (F.col("offset") - F.col("before") - 1).alias("missing"))


def message_archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message that the archive does not hold exactly once and unchanged, with its fault.

    ``unknown``: archived, but not in the topics. Else the first that applies:
    ``missing``, ``changed`` (another key or value) and ``repeated``.
    """
    columns = ["topic", "partition", "offset", "msg_key", "value"]
    place = columns[:3]
    # Equal copies become one row with a count, so that a message archived very often stays small.
    stored = read_table(spark, data_dir, "archived_messages", *columns).groupBy(*columns) \
        .agg(F.count(F.lit(1)).alias("stored"))
    sent = read_table(spark, data_dir, "messages", *columns).dropDuplicates(place).select(
        *place, F.struct("msg_key", "value").alias("sent"))
    both = sent.join(stored, place, "full")
    changed = F.col("sent").isNotNull() & ~F.struct("msg_key", "value").eqNullSafe(F.col("sent"))
    counted = both.groupBy(*place).agg(
        F.coalesce(F.sum("stored"), F.lit(0)).alias("copies"),
        F.coalesce(F.sum(F.when(changed, F.col("stored"))), F.lit(0)).alias("changed"),
        F.bool_or(F.col("sent").isNotNull()).alias("known"),
    )
    fault = F.when(~F.col("known"), "unknown").when(F.col("copies") == 0, "missing") \
        .when(F.col("changed") > 0, "changed").when(F.col("copies") > 1, "repeated")
    return counted.withColumn("fault", fault).where("fault is not null").select(*place, "fault", "copies", "changed")


# Expected rows of the jobs above as DuckDB SQL; the tests compare each job with its statement.

READ_MESSAGE_TOPIC_SQL = "SELECT partition, \"offset\", value FROM messages WHERE topic = 'meter-feed'"

EVEN_COUNTER_MESSAGES_SQL = f"""SELECT partition, "offset", 'b' AS tag, number FROM (
  SELECT partition, "offset", {whole_number_sql('value')} AS number FROM messages WHERE topic = 'meter-feed')
WHERE number IS NOT NULL AND number % 2 = 0"""

MESSAGE_COUNTS_BY_KEY_SQL = """SELECT topic, msg_key, count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values, count(DISTINCT value) AS distinct_values,
       min(produced_at) AS first_produced_at, max(produced_at) AS last_produced_at
FROM messages GROUP BY topic, msg_key"""

MESSAGE_RETRY_DUPLICATES_SQL = """SELECT topic, msg_key, value, count(*) AS copies FROM messages
WHERE msg_key IS NOT NULL AND value IS NOT NULL GROUP BY topic, msg_key, value HAVING count(*) >= 2"""

MESSAGE_PUBLISH_SQL = """SELECT line_id, split_part(line, ',', 1) AS msg_key, line AS value FROM reading_lines"""

MESSAGE_OFFSET_GAPS_SQL = """SELECT topic, partition, before + 1 AS first_missing, "offset" - 1 AS last_missing,
       "offset" - before - 1 AS missing
FROM (SELECT *, lag("offset") OVER (PARTITION BY topic, partition ORDER BY "offset") AS before
      FROM (SELECT DISTINCT topic, partition, "offset" FROM archived_messages))
WHERE "offset" - before > 1"""

METER_DAILY_USAGE_SQL = f"""WITH daily AS (
  SELECT msg_key, CAST(produced_at AS DATE) AS day, max(number) AS counter
  FROM (SELECT *, {whole_number_sql('value')} AS number FROM messages WHERE topic = 'meter-feed')
  WHERE number IS NOT NULL AND msg_key IS NOT NULL GROUP BY ALL),
b AS (SELECT *, max(counter) OVER (PARTITION BY msg_key ORDER BY day
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM daily)
SELECT msg_key, day, counter, CASE WHEN before IS NOT NULL THEN greatest(counter - before, 0) END AS used FROM b"""

MESSAGE_ARCHIVE_AUDIT_SQL = """WITH stored AS (
  SELECT a.topic, a.partition, a."offset", count(*) AS copies, bool_or(m.topic IS NOT NULL) AS known,
         count(*) FILTER (WHERE m.topic IS NOT NULL AND (a.msg_key IS DISTINCT FROM m.msg_key
                                                         OR a.value IS DISTINCT FROM m.value)) AS changed
  FROM archived_messages a LEFT JOIN messages m USING (topic, partition, "offset") GROUP BY ALL),
missing AS (SELECT DISTINCT topic, partition, "offset" FROM messages
            ANTI JOIN archived_messages USING (topic, partition, "offset"))
SELECT topic, partition, "offset", CASE WHEN NOT known THEN 'unknown' WHEN changed > 0 THEN 'changed'
                                        ELSE 'repeated' END AS fault, copies, changed
FROM stored WHERE NOT known OR changed > 0 OR copies > 1
UNION ALL SELECT topic, partition, "offset", 'missing', 0, 0 FROM missing"""
