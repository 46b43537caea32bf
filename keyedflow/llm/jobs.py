"""The corpus operators over whole tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyedflow.llm import archives, chats, languages, lines, mixing, nearest, packing, passages, shards, simhash
from keyedflow.session import work_dir
from keyedflow.sources.tables import read_table

SHARDS = 40


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth that the model has never seen.
    """
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang") \
        .withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)
    model = languages.fit(docs.where("not held_out"))
    return languages.identify(docs.drop("lang"), model) \
        .select("doc_id", "held_out", "lang_pred", "score", "accepted")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts and the digest of what stays of every document without lines that ten documents share."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").fillna("", "text")
    sizes = F.length("text") - F.length(F.replace("text", F.lit("\n"))) + 1
    kept = lines.keep_lines(docs.withColumn("n_lines", sizes.cast("bigint")), lines.repeated_lines(docs))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def group_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash and group of near-copies of every document."""
    found = simhash.near_copies(read_table(spark, data_dir, "documents", "doc_id", "text"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document on one of forty equal shards by its id, and show where it would go with one more."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"))
    placed = shards.place(docs, "doc_id", [1.0] * SHARDS)
    return placed.withColumn("grown_shard", shards.rendezvous_shard("doc_id", [1.0] * (SHARDS + 1)))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    mixed = mixing.mix(read_table(spark, data_dir, "documents", "doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 1,024 tokens."""
    return packing.pack(packing.token_pieces(read_table(spark, data_dir, "documents", "doc_id", "text")))


def render_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training text of every logged conversation that is not the beginning of another."""
    return chats.render(chats.longest_conversations(read_table(spark, data_dir, "conversations")))


def find_nearest(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, data_dir, "embeddings", "vec_id", "embedding")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def find_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of text that two or more documents share."""
    return passages.repeated_passages(read_table(spark, data_dir, "documents", "doc_id", "text"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to web archives, read these back, and return what the merged index says of every page.

    The table doesn't tell when a page was captured; its number stands in for the second.
    """
    folder = work_dir(spark, "archives")
    pages = read_table(spark, data_dir, "pages", "page_id", "url", "html")
    archives.write_archives(pages.withColumn("captured", F.timestamp_seconds(F.pmod("page_id", F.lit(1 << 31)))), folder)
    return archives.capture_histories(archives.read_index(spark, folder)).select(
        F.expr("try_cast(record_id as bigint)").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("bigint").alias("refers_to"), "url_key", "captured", "span")
