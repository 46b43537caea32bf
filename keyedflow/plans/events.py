"""Jobs over the shared event table (``events``: event_id, ts, user_id, event_type, value, props).

Amounts are taken in whole cents (value times 100, rounded half away from
zero) so that sums are exact. Each user's events are ordered by event_id, ts,
event_type, props and value (nulls first); the ordered jobs cut a user's
events into event_id spans so no user is processed by one task alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators import ordered
from keyedflow.operators.pairing import pair_records
from keyedflow.sources.tables import read_table

# Width of the event_id spans that split one user's events across tasks.
EVENT_SPAN = 1 << 22
EVENT_ORDER = ["event_id", "ts", "event_type", "props", "value"]


def event_bucket(span: int = EVENT_SPAN):
    return F.expr(f"event_id div {int(span)}")


def amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events with a user and a value, and ``amount`` in whole cents."""
    events = read_table(spark, data_dir, "events", "event_id", "ts", "user_id", "event_type", "value", "props")
    kept = events.where(F.col("user_id").isNotNull() & F.col("value").isNotNull())
    return kept.withColumn("amount", F.round(F.col("value") * 100).cast("bigint"))


def event_window_avg(spark: SparkSession, data_dir: str, size: int = 3, span: int = EVENT_SPAN) -> DataFrame:
    """Per user, the truncated and exact average amount of every ``size`` consecutive events."""
    windows = ordered.count_windows(amounts(spark, data_dir), "user_id", EVENT_ORDER, event_bucket(span), "amount", size)
    return windows.select(
        "user_id",
        F.col("window_no").cast("bigint"),
        ordered.window_average("window_sum", size, True).alias("avg_truncated"),
        ordered.window_average("window_sum", size, False).alias("avg_exact"),
    )


def event_running_sum(spark: SparkSession, data_dir: str, span: int = EVENT_SPAN) -> DataFrame:
    """Per user, the running total of amounts at every event."""
    running = ordered.running_aggregates(
        amounts(spark, data_dir), ["user_id"], EVENT_ORDER, event_bucket(span), {"total": ("sum", "amount")}
    )
    return running.select("user_id", "event_id", "total")


def event_click_purchase_pairing(spark: SparkSession, data_dir: str, span: int = EVENT_SPAN) -> DataFrame:
    """Each user's clicks and purchases paired one to one in event order (the order pairing rule)."""
    events = read_table(spark, data_dir, "events", "event_id", "ts", "user_id", "event_type", "value", "props")
    sides = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin("click", "purchase"))
    records = sides.withColumn("rec", F.struct("event_id", "value"))
    pairs = pair_records(records, "user_id", "event_type", "rec",
                         ["event_id", "ts", "event_type", "value", "props"], event_bucket(span), left="click")
    return pairs.select(
        "user_id",
        F.col("left_record.event_id").alias("click_event_id"),
        F.col("left_record.value").alias("click_value"),
        F.col("right_record.event_id").alias("purchase_event_id"),
        F.col("right_record.value").alias("purchase_value"),
    )


# Expected rows of the jobs above as DuckDB SQL; the tests compare each job with its statement.

_AMOUNTS = """amounts AS (SELECT *, CAST(round(value * 100) AS BIGINT) AS amount FROM events
                          WHERE user_id IS NOT NULL AND value IS NOT NULL)"""

EVENT_WINDOW_AVG_SQL = f"""WITH {_AMOUNTS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY user_id
             ORDER BY event_id, ts, event_type, props, value NULLS FIRST) AS rn FROM amounts)
SELECT user_id, CAST((rn - 1) // 3 + 1 AS BIGINT) AS window_no,
       CAST(sum(amount) // 3 AS DOUBLE) AS avg_truncated, CAST(sum(amount) AS DOUBLE) / 3 AS avg_exact
FROM numbered GROUP BY user_id, (rn - 1) // 3 HAVING count(*) = 3"""

EVENT_RUNNING_SUM_SQL = f"""WITH {_AMOUNTS}
SELECT user_id, event_id, CAST(sum(amount) OVER (PARTITION BY user_id
       ORDER BY event_id, ts, event_type, props, value NULLS FIRST ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM amounts"""

EVENT_CLICK_PURCHASE_PAIRING_SQL = """WITH sides AS (
  SELECT user_id, event_id, value, event_type AS side,
         row_number() OVER (PARTITION BY user_id ORDER BY event_id, ts, event_type, value, props NULLS FIRST) AS pos
  FROM events WHERE user_id IS NOT NULL AND event_type IN ('click', 'purchase')),
runs AS (SELECT *, max(CASE WHEN prev IS NULL OR prev = side THEN pos END)
                   OVER (PARTITION BY user_id ORDER BY pos ROWS UNBOUNDED PRECEDING) AS run_start
         FROM (SELECT *, lag(side) OVER (PARTITION BY user_id ORDER BY pos) AS prev FROM sides))
SELECT a.user_id,
       CASE WHEN a.side = 'click' THEN a.event_id ELSE b.event_id END AS click_event_id,
       CASE WHEN a.side = 'click' THEN a.value ELSE b.value END AS click_value,
       CASE WHEN a.side = 'click' THEN b.event_id ELSE a.event_id END AS purchase_event_id,
       CASE WHEN a.side = 'click' THEN b.value ELSE a.value END AS purchase_value
FROM runs a JOIN runs b ON a.user_id = b.user_id AND b.pos = a.pos - 1
WHERE (a.pos - a.run_start) % 2 = 1"""
