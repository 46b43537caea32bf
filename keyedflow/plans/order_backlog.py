"""Orders placed, delivered and still open at the end of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.operators.parsing import DELIVERY_LAYOUT, ITEM_LAYOUT, parse_valid
from keyedflow.plans.orders import PARSE_DELIVERY_LINES_SQL, PARSE_ITEM_LINES_SQL
from keyedflow.sources.tables import read_table


def daily_backlog(orders: DataFrame) -> DataFrame:
    """Daily figures of orders with ``placed_on``, ``delivered_on`` (null while open) and ``price``.

    Orders are first summed up by their two dates. Money is only ever added,
    for the days on which it was open, never taken off again: the difference
    of two large sums would lose the small prices.
    """
    worth = F.when(F.isnan("price") | (F.abs("price") == float("inf")), 0.0).otherwise(F.col("price"))
    spans = orders.groupBy("placed_on", "delivered_on").agg(F.count("*").alias("orders"), F.sum(worth).alias("value"))
    none = F.lit(0).cast("bigint")
    placed = spans.select(F.col("placed_on").alias("day"), F.col("orders").alias("placed"), none.alias("delivered"),
                          F.lit(0.0).alias("passing"), F.when(F.col("delivered_on").isNull(), F.col("value")).alias("staying"))
    delivered = spans.where("delivered_on is not null").select(
        F.col("delivered_on").alias("day"), none.alias("placed"), F.col("orders").alias("delivered"),
        F.lit(0.0).alias("passing"), F.lit(None).cast("double").alias("staying"))
    passing = spans.where("delivered_on > placed_on").select(
        F.explode(F.sequence("placed_on", F.date_sub("delivered_on", 1))).alias("day"), none.alias("placed"), none.alias("delivered"),
        F.col("value").alias("passing"), F.lit(None).cast("double").alias("staying"))
    ends = spans.agg(F.min("placed_on").alias("first"), F.greatest(F.max("placed_on"), F.max("delivered_on")).alias("last"))
    quiet = ends.where("first is not null").select(
        F.explode(F.sequence("first", "last")).alias("day"), none.alias("placed"), none.alias("delivered"),
        F.lit(0.0).alias("passing"), F.lit(None).cast("double").alias("staying"))
    days = placed.unionByName(delivered).unionByName(passing).unionByName(quiet).groupBy("day").agg(
        *(F.sum(name).alias(name) for name in ("placed", "delivered", "passing", "staying")))
    # One row per date.
    so_far = Window.orderBy("day")
    return days.select("day", "placed", "delivered", F.sum(F.col("placed") - F.col("delivered")).over(so_far).alias("open_orders"),
                       (F.col("passing") + F.coalesce(F.sum("staying").over(so_far), F.lit(0.0))).alias("open_value"))


def order_backlog_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each date, orders placed and delivered on it, and the number and worth of those open at its end."""
    items = parse_valid(read_table(spark, data_dir, "item_lines", "line_id", "arrived_at", "line"), ITEM_LAYOUT)
    deliveries = parse_valid(read_table(spark, data_dir, "delivery_lines", "arrived_at", "line"), DELIVERY_LAYOUT)
    both = items.select("order_id", F.struct("arrived_at", "line_id", "price").alias("item"),
                        F.lit(None).cast("timestamp_ntz").alias("delivered_at")).unionByName(
        deliveries.select("order_id", F.lit(None).alias("item"), F.col("arrived_at").alias("delivered_at")))
    orders = both.groupBy("order_id").agg(F.min("item").alias("item"), F.min("delivered_at").alias("delivered_at")).where("item is not null")
    delivered = F.when(F.col("delivered_at").isNotNull(), F.greatest("delivered_at", "item.arrived_at"))
    return daily_backlog(orders.select(F.to_date("item.arrived_at").alias("placed_on"), F.to_date(delivered).alias("delivered_on"), "item.price"))


# Expected rows as DuckDB SQL.
ORDER_BACKLOG_BY_DAY_SQL = f"""WITH
items AS (SELECT order_id, min(l.arrived_at) AS placed_at, arg_min(price, (l.arrived_at, line_id)) AS price
          FROM ({PARSE_ITEM_LINES_SQL}) p JOIN item_lines l USING (line_id) WHERE status = 'ok' GROUP BY order_id),
delivered AS (SELECT order_id, min(l.arrived_at) AS delivered_at
              FROM ({PARSE_DELIVERY_LINES_SQL}) p JOIN delivery_lines l USING (line_id) WHERE status = 'ok' GROUP BY order_id),
orders AS (SELECT CAST(placed_at AS DATE) AS placed_on,
                  CASE WHEN delivered_at IS NOT NULL THEN CAST(greatest(delivered_at, placed_at) AS DATE) END AS delivered_on,
                  CASE WHEN isfinite(price) THEN price ELSE 0 END AS price
           FROM items LEFT JOIN delivered USING (order_id)),
days AS (SELECT CAST(unnest(generate_series(min(placed_on), greatest(max(placed_on), max(delivered_on)), INTERVAL 1 DAY)) AS DATE) AS day
         FROM orders)
SELECT day, count(*) FILTER (placed_on = day) AS placed, count(*) FILTER (delivered_on = day) AS delivered,
       count(*) FILTER (placed_on <= day AND coalesce(delivered_on > day, TRUE)) AS open_orders,
       coalesce(fsum(price) FILTER (placed_on <= day AND coalesce(delivered_on > day, TRUE)), 0) AS open_value
FROM days CROSS JOIN orders GROUP BY day"""
