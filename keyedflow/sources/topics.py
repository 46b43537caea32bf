"""Topic messages: Kafka's record layout, reading a topic and publishing to one.

``kafka_records`` shapes rows into the sink layout (string key and value,
optional headers); ``publish`` writes them with acknowledgement from all
replicas, failing the job on a send error. ``read_topic`` subscribes from the
earliest offset with a minimum reader count, keeping partition and offset for
ordering. Both need Spark's Kafka connector on the classpath.

``decode_records`` reads the same layout back from any table holding it, which
is how records written to a file-backed topic are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def kafka_records(df: DataFrame, key: Column, value: Column, headers: dict[str, Column] | None = None) -> DataFrame:
    """Rows in Kafka's sink layout: ``key`` and ``value`` as UTF-8 strings, and named ``headers`` as bytes."""
    cols = [key.cast("string").alias("key"), value.cast("string").alias("value")]
    if headers:
        cols.append(
            F.array(*[
                F.struct(F.lit(name).alias("key"), col.cast("string").cast("binary").alias("value"))
                for name, col in headers.items()
            ]).alias("headers")
        )
    return df.select(*cols)


def publish(records: DataFrame, topic: str, servers: str, options: dict[str, str] | None = None) -> None:
    """Write ``records`` to ``topic``, acknowledged by all replicas; a failed send fails the job."""
    writer = (
        records.write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("kafka.acks", "all")
        .option("kafka.enable.idempotence", "true")
    )
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save()


def read_topic(spark: SparkSession, topic: str, servers: str, readers: int = 4, stream: bool = True) -> DataFrame:
    """Messages of ``topic`` from the earliest offset: partition, offset, key and value as strings."""
    reader = spark.readStream if stream else spark.read
    raw = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("minPartitions", readers)
        .load()
    )
    return raw.select(
        "partition", "offset",
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
    )


def decode_records(records: DataFrame) -> DataFrame:
    """Records in the sink layout as strings, with each header as a string column of its name."""
    headers = F.map_from_entries(
        F.transform("headers", lambda h: F.struct(h["key"], h["value"].cast("string")))
    )
    return records.select(
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
        headers.alias("headers"),
    )
