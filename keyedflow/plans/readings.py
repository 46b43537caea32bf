"""Jobs over the reading feed: ``key,value`` lines from many sensors.

A reading line is valid when, after trailing empty fields are dropped, its
first two fields are whole numbers (key and value). Invalid lines are skipped
by the analytic jobs and kept in a quarantine table by the parsing job. The
feed's order is ``line_id``; one key may carry a large share of all lines, so
every per-key ordered job cuts a key's lines into ``line_id`` spans (see
``keyedflow.operators.ordered``) instead of running one key in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.fields import split_sql, whole_number_sql
from keyedflow.operators import ordered, partitions, ranking
from keyedflow.operators.buffered import full_groups
from keyedflow.operators.keyed import keyed_process, new_maximum_step
from keyedflow.operators.middles import exact_middles
from keyedflow.operators.parsing import READING_LAYOUT, parse_lines, parse_valid, write_quarantine
from keyedflow.session import work_dir
from keyedflow.sources.lines import sequence
from keyedflow.sources.tables import read_table, stored

# Width of the line_id spans that split one key's lines across tasks
# (about four million line ids per span).
LINE_SPAN = 1 << 22
# Narrower spans for scans over the whole feed as one lane, so the numbering
# itself is spread over many tasks (about 65 thousand line ids per span).
LANE_SPAN = 1 << 16


def line_bucket(span: int = LINE_SPAN):
    return F.expr(f"line_id div {int(span)}")


def parsed_readings(lines: DataFrame) -> DataFrame:
    """Every reading line with ``key``, ``value`` (null unless valid) and ``valid``."""
    parsed = parse_lines(lines, READING_LAYOUT)
    return parsed.withColumn("valid", F.col("status") == F.lit("ok")).drop("status")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The valid readings: ``line_id``, ``key``, ``value``."""
    lines = read_table(spark, data_dir, "reading_lines", "line_id", "line")
    return parse_valid(lines, READING_LAYOUT).select("line_id", "key", "value")


def parse_reading_lines(spark: SparkSession, data_dir: str, quarantine: str | None = None) -> DataFrame:
    """Parse every line into key and value, writing invalid lines (line_id, line) to a quarantine table."""
    lines = read_table(spark, data_dir, "reading_lines", "line_id", "line")
    parsed = parsed_readings(lines)
    write_quarantine(parsed, ~F.col("valid"), ["line_id", "line"], quarantine or work_dir(spark, "reading_quarantine"))
    return parsed.select("line_id", "key", "value", "valid")


def _window_avg(spark: SparkSession, data_dir: str, truncate: bool, span: int) -> DataFrame:
    windows = ordered.count_windows(
        valid_readings(spark, data_dir), "key", ["line_id"], line_bucket(span), "value", size=3, last_of="line_id"
    )
    return windows.select("key", "line_id", ordered.window_average("window_sum", 3, truncate).alias("avg"))


def reading_window_avg_truncated(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """Per key, the average of every three consecutive values truncated toward zero."""
    return _window_avg(spark, data_dir, True, span)


def reading_window_avg_exact(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """Per key, the exact average of every three consecutive values."""
    return _window_avg(spark, data_dir, False, span)


def reading_window_avg_map(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """The map-state variant of the window average: every value counts, result truncated.

    Keeping window values under unique map keys counts repeated values each
    time, so its rows equal the truncated average; it shares that operator.
    """
    return _window_avg(spark, data_dir, True, span)


def reading_running_sum(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """For every valid reading, its key's running total; fails if a total leaves 64 bits."""
    running = ordered.running_aggregates(
        valid_readings(spark, data_dir), ["key"], ["line_id"], line_bucket(span), {"total": ("sum", "value")}
    )
    return running.select("line_id", "key", "total")


def reading_running_concat(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """For every valid reading, 'have :' and all values of its key so far joined by ' and '."""
    running = ordered.running_aggregates(
        valid_readings(spark, data_dir), ["key"], ["line_id"], line_bucket(span),
        {"so_far": ("concat", "value")}, separator=" and ",
    )
    return running.select("line_id", "key", F.concat(F.lit("have :"), F.col("so_far")).alias("text"))


def reading_running_max(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """Per key, each reading whose value is greater than every earlier value of the key."""
    running = ordered.running_aggregates(
        valid_readings(spark, data_dir), ["key"], ["line_id"], line_bucket(span), {"before": ("max_before", "value")}
    )
    return running.where(F.col("before").isNull() | (F.col("value") > F.col("before"))).select(
        "line_id", "key", "value"
    )


def reading_key_gaps(spark: SparkSession, data_dir: str, span: int = LINE_SPAN) -> DataFrame:
    """Per key, its valid line count and the largest line_id gap between consecutive valid readings.

    A long gap marks a sensor that went quiet. ``gap_end_line_id`` is the
    line that ended the largest gap (the earliest one on ties); both are null
    for a key with one reading.
    """
    previous = ordered.running_aggregates(
        valid_readings(spark, data_dir), ["key"], ["line_id"], line_bucket(span),
        {"previous_line_id": ("previous", "line_id")},
    )
    gaps = previous.withColumn("gap", F.col("line_id") - F.col("previous_line_id"))
    return gaps.groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("gap").alias("max_gap"),
        F.max_by(F.col("line_id"), F.struct(F.col("gap"), -F.col("line_id"))).alias("gap_end_line_id"),
    ).withColumn("gap_end_line_id", F.when(F.col("max_gap").isNotNull(), F.col("gap_end_line_id")))


def keyed_process_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a user step function over each key's readings in line_id order with private state.

    The step shipped here emits every reading that sets a new maximum for its
    key; any other step with the same signature can be passed to
    ``keyedflow.operators.keyed.keyed_process``.
    """
    return keyed_process(
        valid_readings(spark, data_dir), "key", ["line_id"], new_maximum_step,
        "line_id long, key long, value long",
    )


def reading_key_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the values of each key; fails if a sum leaves 64 bits."""
    return valid_readings(spark, data_dir).groupBy("key").agg(ordered.checked_sum(F.col("value")).alias("total"))


def reading_key_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: line count, sum, minimum, maximum, first and last line_id."""
    return valid_readings(spark, data_dir).groupBy("key").agg(
        F.count(F.lit(1)).alias("lines"),
        ordered.checked_sum(F.col("value")).alias("total"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.min("line_id").alias("first_line_id"),
        F.max("line_id").alias("last_line_id"),
    )


def reading_hot_keys(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most valid readings and their share of all valid readings."""
    counts = valid_readings(spark, data_dir).groupBy("key").agg(F.count(F.lit(1)).alias("lines"))
    all_lines = counts.select(F.sum("lines")).scalar()
    top = ranking.ranked_top_n(counts, n, [F.col("lines").desc(), F.col("key").asc()])
    return top.select(
        F.col("rank").cast("int"), "key", "lines", (F.col("lines") / all_lines).cast("double").alias("share")
    )


def reading_outliers(spark: SparkSession, data_dir: str, times: int = 10, least_lines: int = 5) -> DataFrame:
    """Readings far outside what is usual for their key, such as sensor faults.

    A reading is one if its distance from the key's median is more than
    ``times`` the middle of all such distances. Both are exact. Keys with fewer
    than ``least_lines`` valid lines have no outliers.
    """
    rows = stored(valid_readings(spark, data_dir), "readings")
    medians = exact_middles(rows, "key", "value").where(F.col("count") >= least_lines) \
        .select("key", F.col("middle").cast("bigint").alias("median"))
    distance = F.abs(F.col("value").cast("decimal(20,0)") - F.col("median").cast("decimal(20,0)"))
    # Only a join that hashes the keys' figures leaves a frequent key's readings unsorted. Its distances are written,
    # so that counting them starts from any number of tasks and not from the key's one.
    apart = stored(rows.join(medians.hint("shuffle_hash"), "key").withColumn("distance", distance), "distances")
    spreads = exact_middles(apart, "key", "distance").select("key", F.col("middle").alias("spread"))
    return apart.join(spreads.hint("shuffle_hash"), "key").where(F.col("distance") > F.col("spread") * times) \
        .select("line_id", "key", "value", "median")


def reading_late_lines(spark: SparkSession, data_dir: str, max_lag_seconds: int = 60) -> DataFrame:
    """Lines that arrived more than ``max_lag_seconds`` after they were sent, with the lag."""
    lines = read_table(spark, data_dir, "reading_lines", "line_id", "line", "sent_at", "arrived_at")
    lag = F.timestamp_diff("MICROSECOND", F.col("sent_at"), F.col("arrived_at"))
    late = lines.where(F.col("sent_at").isNotNull() & (lag > F.lit(max_lag_seconds * 1_000_000)))
    return late.select("line_id", "line", (lag / F.lit(1e6)).alias("lag_seconds"))


def reading_first_n(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` valid readings in line_id order."""
    return ranking.first_n(valid_readings(spark, data_dir), n, ["line_id"])


def reading_group_first_n(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The first ``n`` valid readings of each key in line_id order, ranked."""
    top = ranking.group_first_n(valid_readings(spark, data_dir), ["key"], n, [F.col("line_id")])
    return top.select("line_id", "key", "value", F.col("rank").cast("int"))


def reading_group_top_n(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """The ``n`` smallest values of each key, ties broken by line_id, ranked."""
    top = ranking.group_first_n(valid_readings(spark, data_dir), ["key"], n, [F.col("value"), F.col("line_id")])
    return top.select("line_id", "key", "value", F.col("rank").cast("int"))


def reading_sorted_partitions(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Hash-place readings by key, sort each partition by key ascending then value descending."""
    placed = partitions.sorted_partitions(
        valid_readings(spark, data_dir), ["key"], [F.col("key").asc(), F.col("value").desc()], n
    )
    return placed.select("line_id", "key", "value", "part", "position")


def reading_hash_partitions(spark: SparkSession, data_dir: str, n: int | None = None) -> DataFrame:
    """Hash-place readings so each key lands in one partition, reporting the partition."""
    return partitions.hash_partitions(valid_readings(spark, data_dir), ["key"], n).select(
        "line_id", "key", "value", "part"
    )


def reading_range_partitions(spark: SparkSession, data_dir: str, n: int = 2) -> DataFrame:
    """Split readings into ``n`` contiguous key ranges, reporting the partition."""
    return partitions.range_partitions(valid_readings(spark, data_dir), ["key"], n).select(
        "line_id", "key", "value", "part"
    )


def approx_distinct_reading_keys(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct keys among valid readings (HyperLogLog++, relative error ``rsd``)."""
    return valid_readings(spark, data_dir).agg(
        F.approx_count_distinct("key", rsd).cast("double").alias("distinct_keys")
    )


def approx_reading_quantiles(
    spark: SparkSession, data_dir: str, probabilities: tuple[float, ...] = (0.5, 0.9, 0.99), accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of all valid values; rank error at most about 1/``accuracy``."""
    qs = valid_readings(spark, data_dir).agg(
        F.percentile_approx("value", list(probabilities), accuracy).alias("qs")
    )
    return qs.select(
        F.posexplode("qs").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(p)) for p in probabilities]), F.col("i") + 1).alias("p"),
        F.col("value").cast("bigint"),
    )


def even_sequence_replicas(spark: SparkSession, data_dir: str, copies: int = 3) -> DataFrame:
    """The even sequence 2, 4, ..., 2N (N = reading lines), each value sent to ``copies`` consumers.

    The sequence is generated in parallel by ``spark.range``; only the line
    count reaches the driver.
    """
    n = read_table(spark, data_dir, "reading_lines", "line_id").count()
    values = sequence(spark, n, start=2, step=2)
    replicated = partitions.replicate(values, copies).where(F.col("value") % 2 == 0)
    return replicated.select("value", F.col("replica").cast("int"))


def buffered_group_write(
    spark: SparkSession, data_dir: str, size: int = 2, out: str | None = None, span: int = LANE_SPAN
) -> DataFrame:
    """Valid readings in one lane, written in groups of exactly ``size``; a last partial group stays buffered."""
    groups = full_groups(valid_readings(spark, data_dir), ["line_id"], line_bucket(span), size)
    result = groups.select(
        "group_no",
        F.col("rows.line_id").alias("line_ids"),
        F.col("rows.key").alias("keys"),
        F.col("rows.value").alias("values"),
    )
    target = out or work_dir(spark, "buffered_groups")
    result.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)



# Expected rows of the jobs above as DuckDB SQL (tables registered as views
# under their names); the tests compare each job with its statement.

_PARSED_READINGS = f"""
parsed AS (
  SELECT line_id, line, fs,
         CASE WHEN len(fs) >= 2 THEN {whole_number_sql('fs[1]')} END AS k,
         CASE WHEN len(fs) >= 2 THEN {whole_number_sql('fs[2]')} END AS v
  FROM (SELECT line_id, line, {split_sql('line')} AS fs FROM reading_lines)
),
valid AS (SELECT line_id, k AS key, v AS value FROM parsed WHERE k IS NOT NULL AND v IS NOT NULL)"""

PARSE_READING_LINES_SQL = f"""WITH {_PARSED_READINGS}
SELECT line_id,
       CASE WHEN k IS NOT NULL AND v IS NOT NULL THEN k END AS key,
       CASE WHEN k IS NOT NULL AND v IS NOT NULL THEN v END AS value,
       (k IS NOT NULL AND v IS NOT NULL) AS valid
FROM parsed"""

READING_WINDOW_AVG_TRUNCATED_SQL = f"""WITH {_PARSED_READINGS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) AS rn FROM valid)
SELECT key, max(line_id) AS line_id, CAST(sum(value) // 3 AS DOUBLE) AS avg
FROM numbered GROUP BY key, (rn - 1) // 3 HAVING count(*) = 3"""

READING_WINDOW_AVG_EXACT_SQL = f"""WITH {_PARSED_READINGS},
numbered AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) AS rn FROM valid)
SELECT key, max(line_id) AS line_id, CAST(sum(value) AS DOUBLE) / 3 AS avg
FROM numbered GROUP BY key, (rn - 1) // 3 HAVING count(*) = 3"""

READING_RUNNING_SUM_SQL = f"""WITH {_PARSED_READINGS}
SELECT line_id, key,
       CAST(sum(value) OVER (PARTITION BY key ORDER BY line_id ROWS UNBOUNDED PRECEDING) AS BIGINT) AS total
FROM valid"""

READING_RUNNING_CONCAT_SQL = f"""WITH {_PARSED_READINGS}
SELECT line_id, key,
       'have :' || string_agg(CAST(value AS VARCHAR), ' and ')
           OVER (PARTITION BY key ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS text
FROM valid"""

READING_RUNNING_MAX_SQL = f"""WITH {_PARSED_READINGS},
m AS (SELECT *, max(value) OVER (PARTITION BY key ORDER BY line_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM valid)
SELECT line_id, key, value FROM m WHERE before IS NULL OR value > before"""

READING_KEY_SUMS_SQL = f"""WITH {_PARSED_READINGS}
SELECT key, CAST(sum(value) AS BIGINT) AS total FROM valid GROUP BY key"""

READING_KEY_STATS_SQL = f"""WITH {_PARSED_READINGS}
SELECT key, count(*) AS lines, CAST(sum(value) AS BIGINT) AS total, min(value) AS min_value,
       max(value) AS max_value, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM valid GROUP BY key"""

READING_HOT_KEYS_SQL = f"""WITH {_PARSED_READINGS},
counts AS (SELECT key, count(*) AS lines FROM valid GROUP BY key),
ranked AS (SELECT *, row_number() OVER (ORDER BY lines DESC, key) AS rank,
                  lines / (SELECT CAST(sum(lines) AS DOUBLE) FROM counts) AS share FROM counts)
SELECT CAST(rank AS INTEGER) AS rank, key, lines, share FROM ranked WHERE rank <= 10"""

READING_LATE_LINES_SQL = """SELECT line_id, line, (epoch_us(arrived_at) - epoch_us(sent_at)) / 1e6 AS lag_seconds
FROM reading_lines
WHERE sent_at IS NOT NULL AND epoch_us(arrived_at) - epoch_us(sent_at) > 60000000"""

READING_FIRST_N_SQL = f"""WITH {_PARSED_READINGS}
SELECT line_id, key, value FROM valid ORDER BY line_id LIMIT 3"""

READING_GROUP_FIRST_N_SQL = f"""WITH {_PARSED_READINGS},
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY line_id) AS rank FROM valid)
SELECT line_id, key, value, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 2"""

READING_GROUP_TOP_N_SQL = f"""WITH {_PARSED_READINGS},
r AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY value, line_id) AS rank FROM valid)
SELECT line_id, key, value, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 2"""

EVEN_SEQUENCE_REPLICAS_SQL = """SELECT CAST(2 * i AS BIGINT) AS value, CAST(r AS INTEGER) AS replica
FROM range(1, (SELECT count(*) FROM reading_lines) + 1) AS t(i), range(3) AS s(r)"""

BUFFERED_GROUP_WRITE_SQL = f"""WITH {_PARSED_READINGS},
numbered AS (SELECT *, row_number() OVER (ORDER BY line_id) AS rn FROM valid)
SELECT CAST((rn - 1) // 2 + 1 AS BIGINT) AS group_no,
       list(line_id ORDER BY rn) AS line_ids, list(key ORDER BY rn) AS keys, list(value ORDER BY rn) AS "values"
FROM numbered GROUP BY (rn - 1) // 2 HAVING count(*) = 2"""

READING_KEY_GAPS_SQL = f"""WITH {_PARSED_READINGS},
g AS (SELECT key, line_id, line_id - lag(line_id) OVER (PARTITION BY key ORDER BY line_id) AS gap FROM valid)
SELECT key, count(*) AS lines, max(gap) AS max_gap,
       CASE WHEN max(gap) IS NOT NULL THEN arg_max(line_id, (coalesce(gap, -1), -line_id)) END AS gap_end_line_id
FROM g GROUP BY key"""

READING_OUTLIERS_SQL = f"""WITH {_PARSED_READINGS},
medians AS (SELECT key, list_sort(list(value))[(count(*) + 1) // 2] AS median FROM valid GROUP BY key HAVING count(*) >= 5),
apart AS (SELECT line_id, key, value, median, abs(value::HUGEINT - median) AS distance FROM valid JOIN medians USING (key)),
spreads AS (SELECT key, list_sort(list(distance))[(count(*) + 1) // 2] AS spread FROM apart GROUP BY key)
SELECT line_id, key, value, median FROM apart JOIN spreads USING (key) WHERE distance > 10 * spread"""

# Each reading that doesn't rise starts a stretch; a running count of such starts numbers the stretches.
RISING_READING_ALERTS_SQL = f"""WITH {_PARSED_READINGS},
turns AS (SELECT *, coalesce(value <= lag(value) OVER (PARTITION BY key ORDER BY line_id), TRUE) AS turn FROM valid),
numbered AS (SELECT *, count(*) FILTER (turn) OVER (PARTITION BY key ORDER BY line_id) AS stretch FROM turns)
SELECT key, min(line_id) AS first_line_id, max(line_id) AS last_line_id, count(*) AS readings,
       arg_min(value, line_id) AS first_value, arg_max(value, line_id) AS last_value
FROM numbered GROUP BY key, stretch HAVING count(*) >= 4"""

HOURLY_READING_REPORT_SQL = f"""WITH {_PARSED_READINGS},
timed AS (SELECT key, value, r.arrived_at, date_trunc('hour', coalesce(r.sent_at, r.arrived_at)) AS hour_start
          FROM valid JOIN reading_lines r USING (line_id)),
marked AS (SELECT *, arrived_at >= hour_start + INTERVAL 70 MINUTE AS late FROM timed)
SELECT key, hour_start, count(*) FILTER (NOT late) AS lines, coalesce(sum(value) FILTER (NOT late), 0)::BIGINT AS total,
       count(*) FILTER (late) AS late_lines, coalesce(sum(value) FILTER (late), 0)::BIGINT AS late_total
FROM marked GROUP BY key, hour_start"""
