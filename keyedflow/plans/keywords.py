"""Jobs over the keyword control feed and the word lines it filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.functions.fields import split_sql
from keyedflow.operators import control
from keyedflow.sources.tables import read_table


def _control_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "keyword_lines", "line_id", "arrived_at", "line")


def parse_keyword_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every control line with name and keyword (null unless it has two fields) and ``valid``."""
    parsed = control.parse_controls(_control_lines(spark, data_dir))
    return parsed.select("line_id", "arrived_at", "name", "keyword", "valid")


def keyword_validity_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each counted keyword with the arrival interval in which it is in force."""
    return control.validity_ranges(control.counted_controls(_control_lines(spark, data_dir)))


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word lines with the keyword in force at their arrival, kept when the keyword occurs in them."""
    data = read_table(spark, data_dir, "text_lines", "line_id", "arrived_at", "line")
    controls = control.counted_controls(_control_lines(spark, data_dir))
    tagged = control.with_keyword_in_force(data, controls)
    return tagged.where(control.keeps(F.col("line"), F.col("keyword")))


def keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch form of the keyword filter: line_id, line and the keyword applied."""
    return kept_lines(spark, data_dir).select("line_id", "line", "keyword")


def keyword_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per counted control line: data lines seen while it was in force and lines kept; zeros included."""
    data = read_table(spark, data_dir, "text_lines", "line_id", "arrived_at", "line")
    controls = control.counted_controls(_control_lines(spark, data_dir))
    tagged = control.with_keyword_in_force(data, controls).where(F.col("control_line_id").isNotNull())
    counts = tagged.groupBy("control_line_id").agg(
        F.count(F.lit(1)).alias("seen"),
        F.count_if(control.keeps(F.col("line"), F.col("keyword"))).alias("kept"),
    )
    # The counts have at most one row per control line; they are joined as they
    # are (adaptive execution broadcasts them once their size is known) rather
    # than counted first, which would run the whole lookup twice.
    joined = controls.select("control_line_id", "keyword").join(counts, "control_line_id", "left")
    return joined.select(
        "control_line_id", "keyword",
        F.coalesce("seen", F.lit(0)).alias("seen"), F.coalesce("kept", F.lit(0)).alias("kept"),
    )


# Expected rows of the jobs above as DuckDB SQL; the tests compare each job with its statement.

PARSE_KEYWORD_LINES_SQL = f"""SELECT line_id, arrived_at,
       CASE WHEN len(fs) >= 2 THEN fs[1] END AS name, CASE WHEN len(fs) >= 2 THEN fs[2] END AS keyword,
       len(fs) >= 2 AS valid
FROM (SELECT line_id, arrived_at, {split_sql('line')} AS fs FROM keyword_lines)"""

_COUNTED = f"""counted AS (SELECT line_id AS control_line_id, arrived_at, keyword FROM ({PARSE_KEYWORD_LINES_SQL})
                          WHERE valid AND name = 'key')"""

KEYWORD_VALIDITY_RANGES_SQL = f"""WITH {_COUNTED}
SELECT control_line_id, keyword, arrived_at AS valid_from,
       lead(arrived_at) OVER (ORDER BY arrived_at, control_line_id) AS valid_to FROM counted"""

_IN_FORCE = f"""{_COUNTED},
tagged AS (
  SELECT t.line_id, t.line,
         arg_max(c.control_line_id, (c.arrived_at, c.control_line_id)) AS control_line_id,
         arg_max(c.keyword, (c.arrived_at, c.control_line_id)) AS keyword
  FROM text_lines t LEFT JOIN counted c ON c.arrived_at <= t.arrived_at
  GROUP BY t.line_id, t.line)"""

KEYWORD_FILTER_SQL = f"""WITH {_IN_FORCE}
SELECT line_id, line, keyword FROM tagged WHERE keyword IS NOT NULL AND contains(line, keyword)"""

KEYWORD_MATCH_COUNTS_SQL = f"""WITH {_IN_FORCE},
counts AS (SELECT control_line_id, count(*) AS seen, count(*) FILTER (WHERE contains(line, keyword)) AS kept
           FROM tagged WHERE control_line_id IS NOT NULL GROUP BY control_line_id)
SELECT c.control_line_id, c.keyword, coalesce(n.seen, 0) AS seen, coalesce(n.kept, 0) AS kept
FROM counted c LEFT JOIN counts n ON c.control_line_id = n.control_line_id"""
