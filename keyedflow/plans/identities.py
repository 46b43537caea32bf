"""Members that probably registered more than once."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyedflow.operators.components import linked_groups
from keyedflow.sources.tables import read_table

# Characters with the Unicode property White_Space.
WHITE_SPACE = r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"


@F.pandas_udf(StringType())
def _composed(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def comparable(text: Column) -> Column:
    """Text without case, outer white space and differences between canonically equivalent forms; null if empty."""
    bare = F.regexp_replace(F.lower(text), rf"\A{WHITE_SPACE}|{WHITE_SPACE}\z", "")
    return F.nullif(_composed(bare), F.lit(""))


def same_people(names: DataFrame, cities: DataFrame) -> DataFrame:
    """Group member numbers that share a name and a city, directly or through others.

    Takes ``member_id, name`` and ``member_id, city``. Members with the same name
    and city are each linked to the smallest number among them, so a common
    name in a large city costs one link a member. Returns ``member_id, person_id``
    for all members of ``names``.
    """
    ids = names.select("member_id").distinct()
    named = names.select("member_id", comparable(F.col("name")).alias("name")).where("name is not null").distinct()
    placed = cities.select("member_id", comparable(F.col("city")).alias("city")).where("city is not null").distinct()
    traits = named.join(placed, "member_id")
    first = traits.groupBy("name", "city").agg(F.min("member_id").alias("a"), F.max("member_id").alias("last")).where("a < last")
    links = traits.join(first, ["name", "city"]).select("a", F.col("member_id").alias("b"))
    found = linked_groups(links).withColumnRenamed("id", "member_id")
    return ids.join(found, "member_id", "left").select("member_id", F.coalesce("component", "member_id").alias("person_id"))


def member_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The person behind each member number, and how many numbers that person has."""
    people = same_people(read_table(spark, data_dir, "members", "member_id", "name"),
                         read_table(spark, data_dir, "member_cities", "member_id", "city"))
    sizes = people.groupBy("person_id").agg(F.count("*").alias("registrations"))
    return people.join(sizes, "person_id").select("member_id", "person_id", "registrations")


_BARE = r"nfc_normalize(regexp_replace(lower({}), '^[\s\x{{0B}}\x{{85}}\p{{Z}}]+|[\s\x{{0B}}\x{{85}}\p{{Z}}]+$', '', 'g'))"

# Expected rows as DuckDB SQL.
MEMBER_IDENTITIES_SQL = f"""WITH RECURSIVE
traits AS (SELECT DISTINCT member_id, {_BARE.format("name")} AS n, {_BARE.format("city")} AS c
           FROM members JOIN member_cities USING (member_id)),
links AS (SELECT DISTINCT a.member_id AS a, b.member_id AS b FROM traits a JOIN traits b USING (n, c) WHERE n <> '' AND c <> ''),
reached AS (SELECT DISTINCT member_id AS a, member_id AS b FROM members
            UNION SELECT r.a, l.b FROM reached r JOIN links l ON r.b = l.a),
people AS (SELECT a AS member_id, min(b) AS person_id FROM reached GROUP BY a)
SELECT member_id, person_id, count(*) OVER (PARTITION BY person_id) AS registrations FROM people"""
