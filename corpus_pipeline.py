"""Prepare the documents table for training: from raw documents to packed sequences.

Each stage takes what the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import languages, lines, mixing, packing, simhash
from keyedflow.llm.staging import staged


def _read(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def _apart(docs: DataFrame, *columns: Column) -> DataFrame:
    """``text`` and ``columns`` beside all other columns in one column ``row``, so that no names clash."""
    return docs.select(*columns, "text", F.struct(*(c for c in docs.columns if c != "text")).alias("row"))


def _keyed(docs: DataFrame) -> DataFrame:
    """As ``_apart``, with a ``doc_id`` of each row's own; the given one may be null or repeated.

    Written, so that the ids stay the same; packed tightly, as each stage's copy of all texts stays until the end.
    """
    return staged(_apart(docs, F.monotonically_increasing_id().alias("doc_id")), "keyed", "zstd")


def _together(rows: DataFrame, columns: list[str]) -> DataFrame:
    return rows.select(*(F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language is not recognised; the labels stay as they are.

    Without a labelled document there is nothing to recognise them by, and all stay.
    """
    model = languages.fit(docs.select("doc_id", "text", "lang"))
    if not model.languages:
        return docs
    return _together(languages.identify(_apart(docs), model).where("accepted"), docs.columns)


def keep_first_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first of each line that ten documents or more share, and count the characters anew."""
    rows = _keyed(docs)
    kept = lines.keep_lines(rows, lines.repeated_lines(rows, keep_first=True))
    chars = F.when(F.col("n_dropped") > 0, F.length("text")).otherwise(F.col("row.n_chars"))
    return _together(kept.withColumn("row", F.col("row").withField("n_chars", chars.cast(docs.schema["n_chars"].dataType))),
                     docs.columns)


def keep_one_copy(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of every group of near-copies: the one with the smallest id, a null id last."""
    rows = _keyed(docs)
    groups = simhash.near_copies(rows.select("doc_id", "text")).select("doc_id", "component_id")
    first = rows.select("doc_id", F.col("row.doc_id").alias("given")).join(groups, "doc_id").groupBy("component_id").agg(
        F.min(F.struct(F.col("given").isNull(), "given", "doc_id")).alias("first")).select("first.doc_id")
    return _together(rows.join(first, "doc_id", "left_semi"), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its share of all words."""
    rows = _keyed(docs)
    copies = mixing.mix(rows.select("doc_id", "text", "row.source")).where("copies > 0").select("doc_id", "copies")
    return _together(rows.join(copies, "doc_id").withColumn("copy", F.explode(F.expr("sequence(1, copies)"))), docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Give every piece of every document its place in sequences of 1,024 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", keep_first_lines),
    ("near-copies", keep_one_copy),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of ``data_dir``; each stage's result is written before the next reads it."""
    docs = _read(spark, data_dir)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
