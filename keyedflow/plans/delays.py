"""How long readings take to arrive, from one small stored summary per day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.session import work_dir
from keyedflow.sources.tables import read_table

# Size of the quantile sketches. At 8,000 their ranks are off by about 0.05 %, and one takes some 200 KB.
SKETCH_SIZE = 8000
SHARES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def store_daily_delays(lines: DataFrame, table: str) -> None:
    """Append one summary for each day of arrival in ``lines`` to ``table``.

    A summary is a sketch of the day's delays in seconds and their exact
    number. Lines of a day may come in several runs; their summaries add up.
    """
    delay = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("arrived_at")) / F.lit(1e6)
    lines.where("sent_at is not null").groupBy(F.to_date("arrived_at").alias("day")).agg(
        F.count("*").alias("lines"), F.kll_sketch_agg_double(delay, SKETCH_SIZE).alias("delays")) \
        .write.mode("append").parquet(table)


def delay_percentiles(summaries: DataFrame, days: int = 7) -> DataFrame:
    """Percentiles of the delays over the ``days`` dates that end with each day of ``summaries``."""
    counted = summaries.select(F.explode(F.sequence("day", F.date_add("day", days - 1))).alias("day"), "lines", "delays")
    periods = counted.join(summaries.select("day").distinct(), "day", "left_semi").groupBy("day").agg(
        F.sum("lines").alias("lines"), F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    return periods.select("day", "lines", *(
        F.kll_sketch_get_quantile_double("delays", F.lit(share)).alias(name) for name, share in SHARES.items()))


def feed_delay_percentiles(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Median, 90th and 99th percentile of the readings' delay over the seven days up to each day."""
    table = table or work_dir(spark, "daily_delays")
    store_daily_delays(read_table(spark, data_dir, "reading_lines", "sent_at", "arrived_at"), table)
    return delay_percentiles(spark.read.parquet(table))
