"""Jobs over comma-separated word lines (``text_lines``) and document texts (``documents``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyedflow.functions.fields import split_fields, split_sql
from keyedflow.operators import ranking, text
from keyedflow.session import work_dir
from keyedflow.sources.lines import RECORD_SEPARATOR, write_lines
from keyedflow.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines", *(columns or ("line",)))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every comma-separated token over all text lines."""
    return text.word_count(_lines(spark, data_dir))


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct comma-separated token of the text lines."""
    return text.distinct_words(_lines(spark, data_dir))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence with its line_id and 1-based position, tokenised partition by partition."""
    return text.line_tokens(_lines(spark, data_dir, "line_id", "line"))


def word_count_top_n(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The ``n`` most frequent tokens, ties by token in code point order."""
    counts = text.word_count(_lines(spark, data_dir))
    top = ranking.ranked_top_n(counts, n, [F.col("count").desc(), F.col("word").asc()])
    return top.select(F.col("rank").cast("int"), "word", "count")


def document_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every comma-separated token over all document texts; null texts give none."""
    docs = read_table(spark, data_dir, "documents", "text")
    return text.word_count(docs, line="text")


def distinct_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct line text once, with its smallest line_id and number of copies."""
    return _lines(spark, data_dir, "line_id", "line").groupBy("line").agg(
        F.min("line_id").alias("first_line_id"), F.count(F.lit(1)).alias("copies")
    )


def approx_distinct_words(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct tokens (HyperLogLog++, relative standard error ``rsd``)."""
    words = text.tokens(_lines(spark, data_dir), "line")
    return words.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words"))


def approx_heavy_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens making up more than ``share`` of all token occurrences, with their counts.

    Counts come from a map-side pre-aggregated grouped count, so they are exact
    and well within the allowed error; the total is a scalar subquery over the
    same counts.
    """
    counts = text.word_count(_lines(spark, data_dir))
    total = counts.select(F.sum("count")).scalar()
    heavy = counts.where(F.col("count") > total * F.lit(share))
    return heavy.select("word", F.col("count").alias("est_count"))


def counted_text_write(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write every text line unchanged as one record of a new text folder; return the records written.

    Lines may hold line breaks, so records are separated by the ASCII record
    separator (U+001E); reading the folder with the same ``lineSep`` gives the
    lines back unchanged. The count is observed during the write.
    """
    target = out or work_dir(spark, "text_lines_copy")
    written = write_lines(_lines(spark, data_dir), "line", target, separator=RECORD_SEPARATOR)
    return spark.range(1).select(F.lit(written).cast("bigint").alias("lines_written"))


def trending_words(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Per day after the first, the ``n`` words whose use rose most against the day before."""
    lines = _lines(spark, data_dir, "arrived_at", "line").withColumn("day", F.to_date("arrived_at"))
    counts = lines.select("day", F.explode(split_fields(F.col("line"))).alias("word")) \
        .groupBy("day", "word").agg(F.count(F.lit(1)).alias("count"))
    earlier = counts.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("previous"))
    first = lines.agg(F.min("day").alias("first"))
    rising = counts.join(earlier, ["day", "word"], "left").withColumn("previous", F.coalesce("previous", F.lit(0))) \
        .withColumn("rise", F.col("count") - F.col("previous")).join(F.broadcast(first), F.expr("day > first and rise > 0"))
    rank = F.row_number().over(Window.partitionBy("day").orderBy(F.desc("rise"), "word"))
    return rising.withColumn("rank", rank).where(F.col("rank") <= n) \
        .select("day", "rank", "word", "count", "previous", "rise")


def word_pair_affinity(spark: SparkSession, data_dir: str, least_lines: int = 5) -> DataFrame:
    """Pairs of words that at least ``least_lines`` lines share, and how far beyond chance (``lift``).

    A line gives each pair of its own words once, so the work grows with the
    lines and their lengths. Counting starts where the pairs are made.
    """
    lines = _lines(spark, data_dir)
    words = F.array_sort(F.array_distinct(F.filter(split_fields(F.col("line")), lambda word: word != "")))
    split = lines.select(words.alias("words"))
    first = split.select("words", F.posexplode("words").alias("place", "word_a"))
    pairs = first.select("word_a", F.explode(F.expr("slice(words, place + 2, size(words))")).alias("word_b")) \
        .groupBy("word_a", "word_b").agg(F.count(F.lit(1)).alias("lines")).where(F.col("lines") >= least_lines)
    single = split.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n")) \
        .where(F.col("n") >= least_lines)
    everything = lines.select(F.count(F.lit(1))).scalar()
    counted = pairs.join(single.select(F.col("word").alias("word_a"), F.col("n").alias("a")), "word_a") \
        .join(single.select(F.col("word").alias("word_b"), F.col("n").alias("b")), "word_b")
    lift = F.col("lines").cast("double") * everything / (F.col("a").cast("double") * F.col("b"))
    return counted.select("word_a", "word_b", "lines", lift.alias("lift"))


# Expected rows of the jobs above as DuckDB SQL; the tests compare each job with its statement.

_TOKENS = f"SELECT line_id, unnest({split_sql('line')}) AS word FROM text_lines"

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS}) GROUP BY word"

DISTINCT_TOKENS_SQL = f"SELECT DISTINCT word FROM ({_TOKENS})"

LINE_TOKENS_SQL = f"""SELECT line_id, CAST(generate_subscripts(fs, 1) AS INTEGER) AS position, unnest(fs) AS word
FROM (SELECT line_id, {split_sql('line')} AS fs FROM text_lines)"""

WORD_COUNT_TOP_N_SQL = f"""SELECT CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT word, count, row_number() OVER (ORDER BY count DESC, word) AS rank
  FROM ({WORD_COUNT_SQL})) WHERE rank <= 20"""

DOCUMENT_WORD_COUNT_SQL = f"""SELECT word, count(*) AS count
FROM (SELECT unnest({split_sql('text')}) AS word FROM documents WHERE text IS NOT NULL) GROUP BY word"""

DISTINCT_TEXT_LINES_SQL = """SELECT line, min(line_id) AS first_line_id, count(*) AS copies
FROM text_lines GROUP BY line"""

COUNTED_TEXT_WRITE_SQL = "SELECT count(*) AS lines_written FROM text_lines"

TRENDING_WORDS_SQL = f"""WITH counts AS (
  SELECT day, word, count(*) AS count
  FROM (SELECT CAST(arrived_at AS DATE) AS day, unnest({split_sql('line')}) AS word FROM text_lines) GROUP BY day, word),
rises AS (
  SELECT a.day, a.word, a.count, coalesce(b.count, 0) AS previous, a.count - coalesce(b.count, 0) AS rise
  FROM counts a LEFT JOIN counts b ON b.word = a.word AND b.day + 1 = a.day
  WHERE a.day > (SELECT CAST(min(arrived_at) AS DATE) FROM text_lines))
SELECT day, CAST(rank AS INTEGER) AS rank, word, count, previous, rise
FROM (SELECT *, row_number() OVER (PARTITION BY day ORDER BY rise DESC, word) AS rank FROM rises WHERE rise > 0)
WHERE rank <= 10"""


WORD_PAIR_AFFINITY_SQL = f"""WITH tokens AS (
  SELECT DISTINCT id, word FROM (
    SELECT id, unnest({split_sql('line')}) AS word FROM (SELECT row_number() OVER () AS id, line FROM text_lines))
  WHERE word <> ''),
single AS (SELECT word, count(*) AS n FROM tokens GROUP BY word),
pairs AS (SELECT a.word AS word_a, b.word AS word_b, count(*) AS lines
          FROM tokens a JOIN tokens b ON a.id = b.id AND a.word < b.word GROUP BY ALL HAVING count(*) >= 5)
SELECT word_a, word_b, lines, CAST(lines AS DOUBLE) * (SELECT count(*) FROM text_lines) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pairs JOIN single a ON a.word = word_a JOIN single b ON b.word = word_b"""
