"""The pipeline over a small table: every stage keeps what it should."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from keyedflow.llm.mixing import MAX_REPEATS


def test_pipeline_stages_keep_the_columns_of_documents(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, f"{data_root}/odd")
        assert docs.columns == columns, name
        docs = docs.cache()
        assert docs.count() > 0, name
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, f"{data_root}/odd")
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_repeated_ids_and_clashing_columns_pass_every_stage(spark):
    # Made-up rows: ten share a first line; two of them share an id, as does a row without that line.
    rows = [(7 if i < 2 else i, f"Shared start\nown words of text number {i} and more {i * i}", "en", "web", 50) for i in range(10)]
    rows.append((7, "Only here\nand nowhere else but in this one row", "en", "web", 44))
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    extra = ("found", "score", "keep", "row_key", "copy", "row", "n_dropped", "copies", "accepted")
    docs = docs.select("*", *(F.lit(name).alias(name) for name in extra))
    kept = dict(corpus_pipeline.STAGES)["line dedup"](spark, docs, "").collect()
    assert sorted(r.text.count("\n") for r in kept) == [0] * 9 + [1, 1]
    assert rows[-1][1] in [r.text for r in kept]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, "").cache()
        assert docs.count() and all(r[c] == c for r in docs.collect() for c in extra), name
    assert corpus_pipeline.STAGES[-1][1](spark, docs, "").count() > 0


def test_empty_tables_pass_every_stage(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
        assert docs.count() == 0, name


def test_null_and_repeated_ids_pass_every_stage(spark):
    def text(seed: int) -> str:
        rng = random.Random(seed)
        return " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(60))

    # Made-up rows: two without an id, three that share one, a copy of a text without an id, and plain ones.
    ids = [None, None, 7, 7, 7, 8, *range(100, 130)]
    texts = [text(i) for i in range(len(ids))]
    texts[5] = texts[0]
    rows = [(i, t, "en", "web", len(t)) for i, t in zip(ids, texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("language ID", "line dedup"):
        docs = stages[name](spark, docs, "").cache()
        assert Counter(r.doc_id for r in docs.collect()) == Counter(ids), name
    docs = stages["near-copies"](spark, docs, "").cache()
    assert Counter(r.text for r in docs.collect()) == Counter(set(texts))
    assert Counter(r.doc_id for r in docs.collect()) == Counter(ids[1:])
    docs = stages["source mix"](spark, docs, "").cache()
    taken = Counter(r.text for r in docs.collect())
    assert set(taken) == set(texts) and max(taken.values()) <= MAX_REPEATS
    assert stages["packing"](spark, docs, "").count() == docs.count()


def test_written_copies_of_all_texts_are_packed_tightly(spark):
    docs = spark.createDataFrame([(1, "one two three")], "doc_id long, text string")
    assert all(name.endswith(".zstd.parquet") for name in corpus_pipeline._keyed(docs).inputFiles())
