"""Jobs over the member list, member cities and the name-to-age entries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.operators.joins import join_filled, latest_per_key, lookup
from keyedflow.sources.tables import read_table

# Filler for the other side's value when an outer join finds no row.
MISSING = "NULL"


def _members(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "members", "member_id", "name")


def _cities(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "member_cities", "member_id", "city")


def member_city_inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a member row and a city row with equal member_id."""
    return _members(spark, data_dir).join(_cities(spark, data_dir), "member_id", "inner").select(
        "member_id", "name", "city"
    )


def member_city_left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every member row with its city rows; a member with no city row gets the text NULL."""
    joined = join_filled(_members(spark, data_dir), _cities(spark, data_dir), ["member_id"], {"city": MISSING})
    return joined.select("member_id", "name", "city")


def member_city_right_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every city row with its members (city before name); a city row with no member gets name NULL."""
    joined = join_filled(
        _cities(spark, data_dir), _members(spark, data_dir), ["member_id"], {"name": MISSING}, how="right"
    )
    return joined.select("member_id", "city", "name")


def age_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name to age from the entry with the greatest entry_id per name (a null name is a name of its own)."""
    entries = read_table(spark, data_dir, "age_entries", "entry_id", "name", "age")
    return latest_per_key(entries, "name", "entry_id", ["age"])


def age_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each member row as 'name,age' text from the latest age entry; misses and nulls print as null."""
    found = lookup(_members(spark, data_dir), age_table(spark, data_dir).select("name", "age"), "name")
    text = F.concat(
        F.coalesce(F.col("name"), F.lit("null")), F.lit(","), F.coalesce(F.col("age").cast("string"), F.lit("null"))
    )
    return found.select("member_id", text.alias("text"))


def age_lookup_upsert(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """The name-to-age table kept by upserting age entries as they arrive; the latest entry per name wins.

    Entries are read as a stream and each micro-batch is merged into a
    versioned keyed table; see ``keyedflow.streaming.upsert``.
    """
    from keyedflow.streaming.upsert import upsert_latest_stream

    from keyedflow.sources.tables import stream_table

    entries = stream_table(spark, data_dir, "age_entries").where(F.col("name").isNotNull())
    return upsert_latest_stream(spark, entries, "name", "entry_id", ["age"], table)


def members_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct members per city through the member-city join (a null city is its own group)."""
    joined = _members(spark, data_dir).select("member_id").join(_cities(spark, data_dir), "member_id", "inner")
    return joined.groupBy("city").agg(F.count_distinct("member_id").alias("members"))


def members_per_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (member_id, name) pairs per age taken from the latest entry for the exact name."""
    members = _members(spark, data_dir).distinct()
    aged = lookup(members, age_table(spark, data_dir).select("name", "age"), "name")
    return aged.groupBy("age").agg(F.count(F.lit(1)).alias("members"))


# Expected rows of the jobs above as DuckDB SQL; the tests compare each job with its statement.

MEMBER_CITY_INNER_JOIN_SQL = """SELECT m.member_id, m.name, c.city
FROM members m JOIN member_cities c ON m.member_id = c.member_id"""

MEMBER_CITY_LEFT_JOIN_SQL = """SELECT m.member_id, m.name,
       CASE WHEN c.member_id IS NULL THEN 'NULL' ELSE c.city END AS city
FROM members m LEFT JOIN member_cities c ON m.member_id = c.member_id"""

MEMBER_CITY_RIGHT_JOIN_SQL = """SELECT c.member_id, c.city,
       CASE WHEN m.member_id IS NULL THEN 'NULL' ELSE m.name END AS name
FROM members m RIGHT JOIN member_cities c ON m.member_id = c.member_id"""

_LATEST_AGES = """latest AS (SELECT name, age, entry_id FROM (
                     SELECT *, row_number() OVER (PARTITION BY name ORDER BY entry_id DESC) AS rn FROM age_entries)
                   WHERE rn = 1)"""

AGE_LOOKUP_SQL = f"""WITH {_LATEST_AGES}
SELECT m.member_id, coalesce(m.name, 'null') || ',' || coalesce(CAST(l.age AS VARCHAR), 'null') AS text
FROM members m LEFT JOIN latest l ON m.name IS NOT DISTINCT FROM l.name"""

AGE_LOOKUP_UPSERT_SQL = f"""WITH {_LATEST_AGES}
SELECT name, entry_id, age FROM latest WHERE name IS NOT NULL"""

MEMBERS_PER_CITY_SQL = """SELECT c.city, count(DISTINCT m.member_id) AS members
FROM members m JOIN member_cities c ON m.member_id = c.member_id GROUP BY c.city"""

MEMBERS_PER_AGE_SQL = f"""WITH {_LATEST_AGES},
pairs AS (SELECT DISTINCT member_id, name FROM members)
SELECT l.age, count(*) AS members
FROM pairs p LEFT JOIN latest l ON p.name IS NOT DISTINCT FROM l.name GROUP BY l.age"""
