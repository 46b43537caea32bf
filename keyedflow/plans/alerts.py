"""Alerts that time itself raises: sensors that fall silent and orders whose delivery is overdue.

The feeds are read as streams in arrival order. The clock of a job is the
latest arrival so far, also of lines that don't parse, so an alert comes with
the first micro-batch after its time is over, whether or not its key is ever
heard of again. What the jobs remember of a key is kept in a table of changes
(``keyedflow.streaming.changes``): each micro-batch writes only the keys that
it changed, and a replay rewrites the same folders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.parsing import DELIVERY_LAYOUT, ITEM_LAYOUT, READING_LAYOUT, parse_lines
from keyedflow.plans.orders import PARSE_DELIVERY_LINES_SQL, PARSE_ITEM_LINES_SQL
from keyedflow.plans.readings import PARSE_READING_LINES_SQL
from keyedflow.session import work_dir
from keyedflow.sources.tables import stream_table
from keyedflow.streaming.changes import latest_of, read_changes, write_changes

SILENCE_SCHEMA = "key long, last_line_id long, last_value long, silent_since timestamp_ntz, readings long"
HEARD_SCHEMA = "key long, last struct<arrived_at: timestamp_ntz, line_id: long, value: long>, readings long"
OVERDUE_SCHEMA = "order_id long, item_line_id long, product_name string, price double, due_at timestamp_ntz"
ITEM_RECORD = "struct<arrived_at: timestamp_ntz, line_id: bigint, product_name: string, price: double>"
WAITING_SCHEMA = f"order_id long, item {ITEM_RECORD}, delivered_at timestamp_ntz, settled boolean, seen timestamp_ntz"


def _clock(rows: DataFrame, arrival: str) -> Column:
    """The latest arrival, as a constant that no time zone shifts."""
    return F.lit(rows.agg(F.max(arrival).cast("string")).first()[0]).cast("timestamp_ntz")


def _run_to_end(stream: DataFrame, apply: Callable[[DataFrame, int], None], folder: str, schema: str) -> DataFrame:
    """Run ``apply`` on every micro-batch of the input present; return the alerts it wrote."""
    query = (
        stream.writeStream.foreachBatch(apply).option("checkpointLocation", f"{folder}/_checkpoints/alerts")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    try:
        return stream.sparkSession.read.schema(f"{schema}, batch_id long").parquet(f"{folder}/alerts").drop("batch_id")
    except AnalysisException:  # no input yet
        return stream.sparkSession.createDataFrame([], schema)


def _not_forgotten(rows: DataFrame) -> DataFrame:
    return latest_of("key")(rows).where("last is not null")


def watch_silences(spark: SparkSession, lines: DataFrame, folder: str, hours: int = 24) -> DataFrame:
    """Report each key that sends no valid reading for more than ``hours`` hours.

    Lines are first summed up by key and clock hour. A silence of an hour or
    more never lies inside one, so a busy key costs the window below one row
    an hour. A key is forgotten once its silence is reported.
    """
    parsed = parse_lines(lines.select("line_id", "arrived_at", "line"), READING_LAYOUT)
    limit = F.expr(f"interval '{int(hours)}' hour")

    def apply(batch: DataFrame, batch_id: int) -> None:
        heard = batch.groupBy("key", F.to_date("arrived_at").alias("day"), F.hour("arrived_at").alias("hour")).agg(
            F.min("arrived_at").alias("first_at"), F.max(F.struct("arrived_at", "line_id", "value")).alias("last"),
            F.count("*").alias("readings")).drop("day", "hour").withColumn("fresh", F.lit(True))
        before = read_changes(batch.sparkSession, f"{folder}/heard", batch_id, HEARD_SCHEMA, _not_forgotten)
        if before is not None:
            heard = heard.unionByName(before.withColumns({"first_at": F.col("last.arrived_at"), "fresh": F.lit(False)}))
        heard = heard.persist()
        order = Window.partitionBy("key").orderBy("last")
        pause = F.col("first_at") > F.lag("last.arrived_at").over(order) + limit
        # Skipped lines have no key. They move the clock and never fall silent.
        silent = F.col("key").isNotNull() & (F.col("last.arrived_at") + limit < _clock(heard, "last.arrived_at"))
        spells = heard.withColumn("pause", pause).withColumn("spell", F.count_if("pause").over(order)).groupBy("key", "spell").agg(
            F.max("last").alias("last"), F.sum("readings").alias("readings"), F.max("fresh").alias("fresh")) \
            .withColumn("silent", silent).persist()
        spells.where("silent").select(
            "key", F.col("last.line_id").alias("last_line_id"), F.col("last.value").alias("last_value"),
            F.col("last.arrived_at").alias("silent_since"), "readings") \
            .write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")
        kept = spells.groupBy("key").agg(F.max(F.when(~F.col("silent"), F.struct("last", "readings"))).alias("kept"),
                                         F.max(F.col("fresh") | F.col("silent")).alias("changed"))
        write_changes(kept.where("changed").select("key", "kept.last", "kept.readings"), f"{folder}/heard", batch_id)
        spells.unpersist()
        heard.unpersist()

    return _run_to_end(parsed, apply, folder, SILENCE_SCHEMA)


def silent_sensors(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every silence of more than a day in the reading feed, with the key's last reading before it."""
    return watch_silences(spark, stream_table(spark, data_dir, "reading_lines"), folder or work_dir(spark, "silences"))


def _merged_orders(rows: DataFrame) -> DataFrame:
    return latest_of("order_id")(rows)


def watch_deliveries(spark: SparkSession, items: DataFrame, deliveries: DataFrame, folder: str, hours: int = 24) -> DataFrame:
    """Report each order without a delivery within ``hours`` hours of its first item line, once.

    A micro-batch is expected to hold what arrived up to its time in both
    feeds. An order is settled when its delivery came in time or it has been
    reported; of settled orders only the number and two times are kept, so that later
    lines with their numbers change nothing.
    """
    item = parse_lines(items.select("line_id", "arrived_at", "line"), ITEM_LAYOUT)
    delivery = parse_lines(deliveries.select("line_id", "arrived_at", "line"), DELIVERY_LAYOUT)
    record = F.struct("arrived_at", "line_id", "product_name", "price").cast(ITEM_RECORD)
    records = item.select(
        "order_id", F.when(F.col("status") == "ok", record).alias("item"),
        F.lit(None).cast("timestamp_ntz").alias("delivered_at"), F.col("arrived_at").alias("seen"),
    ).unionByName(delivery.select(
        "order_id", F.lit(None).cast(ITEM_RECORD).alias("item"),
        F.when(F.col("status") == "ok", F.col("arrived_at")).alias("delivered_at"), F.col("arrived_at").alias("seen")))

    def earliest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("order_id").agg(
            F.min("item").alias("item"), F.min("delivered_at").alias("delivered_at"), F.max("settled").alias("settled"),
            F.max("seen").alias("seen"), F.max("fresh").alias("fresh"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"settled": F.lit(False), "fresh": F.lit(True)})
        before = read_changes(batch.sparkSession, f"{folder}/waiting", batch_id, WAITING_SCHEMA, _merged_orders)
        if before is not None:
            rows = rows.unionByName(before.withColumn("fresh", F.lit(False)))
        orders = earliest(rows).withColumn("due_at", F.col("item.arrived_at") + F.expr(f"interval '{int(hours)}' hour")).persist()
        in_time = F.coalesce(F.col("delivered_at") <= F.col("due_at"), F.lit(False))
        overdue = F.coalesce(~F.col("settled") & ~in_time & (F.col("due_at") <= _clock(orders, "seen")), F.lit(False))
        orders.where(overdue).select("order_id", F.col("item.line_id").alias("item_line_id"), "item.product_name", "item.price", "due_at") \
            .write.mode("overwrite").parquet(f"{folder}/alerts/batch_id={batch_id}")
        settled = F.col("settled") | in_time | overdue
        write_changes(orders.where(F.col("fresh") | overdue).select(
            "order_id", F.when(~settled, F.col("item")).alias("item"), "delivered_at", settled.alias("settled"), "seen"),
            f"{folder}/waiting", batch_id)
        orders.unpersist()

    return _run_to_end(records, apply, folder, OVERDUE_SCHEMA)


def overdue_deliveries(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Every order whose delivery had not arrived a day after its item line."""
    items, deliveries = (stream_table(spark, data_dir, name) for name in ("item_lines", "delivery_lines"))
    return watch_deliveries(spark, items, deliveries, folder or work_dir(spark, "overdue"))


# Expected rows as DuckDB SQL.
SILENT_SENSORS_SQL = f"""WITH parsed AS MATERIALIZED ({PARSE_READING_LINES_SQL}),
heard AS (
  SELECT key, value, line_id, r.arrived_at,
         lead(r.arrived_at) OVER (PARTITION BY key ORDER BY r.arrived_at, line_id) AS next_at,
         row_number() OVER (PARTITION BY key ORDER BY r.arrived_at, line_id) AS place
  FROM parsed JOIN reading_lines r USING (line_id) WHERE valid),
silences AS (
  SELECT * FROM heard
  WHERE coalesce(next_at, (SELECT max(arrived_at) FROM reading_lines)) > arrived_at + INTERVAL 24 HOUR)
SELECT key, line_id AS last_line_id, value AS last_value, arrived_at AS silent_since,
       place - coalesce(lag(place) OVER (PARTITION BY key ORDER BY place), 0) AS readings
FROM silences"""

OVERDUE_DELIVERIES_SQL = f"""WITH
items AS (
  SELECT order_id, unnest(min_by(struct_pack(item_line_id := line_id, product_name := product_name, price := price,
                                             due_at := l.arrived_at + INTERVAL 24 HOUR), (l.arrived_at, line_id)))
  FROM ({PARSE_ITEM_LINES_SQL}) p JOIN item_lines l USING (line_id) WHERE status = 'ok' GROUP BY order_id),
delivered AS (
  SELECT order_id, min(l.arrived_at) AS delivered_at
  FROM ({PARSE_DELIVERY_LINES_SQL}) p JOIN delivery_lines l USING (line_id) WHERE status = 'ok' GROUP BY order_id)
SELECT order_id, item_line_id, product_name, price, due_at
FROM items LEFT JOIN delivered USING (order_id)
WHERE (delivered_at IS NULL OR delivered_at > due_at)
  AND due_at <= greatest((SELECT max(arrived_at) FROM item_lines), (SELECT max(arrived_at) FROM delivery_lines))"""
