"""Dropping lines that many documents repeat."""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type
from xxhash import xxh3_128_digest

from keyedflow.llm.staging import staged

MIN_DOCUMENTS = 10
BATCH = 1 << 16


def line_keys(text: bytes) -> list[bytes]:
    """Key of every line: without ASCII white space around it, and A-Z as lower case."""
    return [line.strip().lower() for line in text.split(b"\n")]


def line_places(docs: DataFrame, min_chars: int = 1) -> DataFrame:
    """Return ``hash, doc_id, place`` of every line whose key has ``min_chars`` characters or more."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, rows, places = [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                for place, key in enumerate(line_keys(text or b"")):
                    if len(key) >= min_chars and (min_chars <= 1 or len(key.decode()) >= min_chars):
                        hashes.append(xxh3_128_digest(key))
                        rows.append(row)
                        places.append(place)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes, pa.binary()), batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(places, pa.int32())], ["hash", "doc_id", "place"])

    schema = T.StructType([T.StructField("hash", T.BinaryType()), docs.schema["doc_id"],
                           T.StructField("place", T.IntegerType())])
    return docs.where("doc_id is not null").select("doc_id", F.col("text").cast("binary")).mapInArrow(run, schema)


def _edge(hashed: bytes, doc: object, place: int | None, documents: int) -> tuple:
    return doc, place, hashed, documents


def _runs(rows: Iterator[tuple], min_documents: int, keep_first: bool) -> Iterator[tuple]:
    """Lines to drop, as ``doc_id, place, None, 0``, from one partition's sorted ``hash, doc_id, place``.

    Holds the lines of a hash only until it has enough documents. The first
    and the last hash of a partition may go on in its neighbours: their lines
    that can't be decided here come with the hash, and so does a count of
    their documents here, in a row without a place.
    """
    current, edge = None, True

    def close(last: bool) -> Iterator[tuple]:
        if edge or last:
            yield _edge(current, first[0], first[1], 0)
            yield from (_edge(current, d, p, 0) for d, p in held)
            yield _edge(current, None, None, documents)
        elif documents >= min_documents and not keep_first:
            yield first[0], first[1], None, 0

    for hashed, doc, place in rows:
        if hashed != current:
            if current is not None:
                yield from close(False)
                edge = False
            current, first, held, documents, last_doc = hashed, (doc, place), [], 1, doc
            if min_documents > 1:
                continue
        else:
            if doc != last_doc:
                documents, last_doc = documents + 1, doc
            held.append((doc, place))
        if documents >= min_documents:
            yield from ((d, p, None, 0) for d, p in held)
            held = []
    if current is not None:
        yield from close(True)


def repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = 1, keep_first: bool = False
) -> DataFrame:
    """Find the lines whose key occurs in at least ``min_documents`` documents.

    Takes ``doc_id`` and ``text``. Returns ``doc_id, n_dropped, keep`` for each
    document that loses lines. ``keep`` is a compressed bitmap with one bit per
    line up to the last dropped one; ``keep_lines`` applies it. With
    ``keep_first`` the first of the repeated lines, by doc_id and place, stays.

    A line's key leaves out ASCII white space at both ends and the case of
    A-Z; keys under ``min_chars`` characters are never dropped. A null text
    has one empty line. Documents with a null doc_id lose nothing, and rows
    that repeat a doc_id count as one document and should hold one text.

    Hashes of the keys are sorted over range partitions together with document
    and place, so a frequent line spans several partitions.
    """
    kind = docs.schema["doc_id"].dataType
    places = staged(line_places(docs, min_chars), "lines")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        found = _runs(rows, min_documents, keep_first)
        while part := list(islice(found, BATCH)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind_) for values, kind_ in zip(zip(*part), (to_arrow_type(kind), pa.int32(),
                                                                             pa.binary(), pa.int64()))],
                ["doc_id", "place", "hash", "documents"])

    schema = T.StructType([T.StructField("doc_id", kind), T.StructField("place", T.IntegerType()),
                           T.StructField("hash", T.BinaryType()), T.StructField("documents", T.LongType())])
    marked = staged(places.repartitionByRange("hash", "doc_id").sortWithinPartitions("hash", "doc_id", "place")
                    .mapInArrow(run, schema), "repeated-lines")
    # Under min_documents documents and one summary for two hashes of each partition.
    edges = marked.where("hash is not null")
    frequent = edges.groupBy("hash").agg(F.sum("documents").alias("total"), F.min(
        F.when(F.col("place").isNotNull(), F.struct("doc_id", "place"))).alias("first")).where(
        F.col("total") >= min_documents)
    late = edges.drop("documents").where("place is not null").join(F.broadcast(frequent), "hash")
    if keep_first:
        late = late.where(F.struct("doc_id", "place") != F.col("first"))
    drops = marked.where("hash is null").select("doc_id", "place").unionByName(late.select("doc_id", "place"))
    lists = drops.groupBy("doc_id").agg(F.collect_set("place").alias("places"))
    return lists.select("doc_id", F.size("places").alias("n_dropped"), _bitmap("places").alias("keep"))


@F.arrow_udf(T.BinaryType())
def _bitmap(dropped: pa.Array) -> pa.Array:
    def pack(places: np.ndarray) -> bytes:
        keep = np.ones(-(-(places.max() + 1) // 8) * 8, bool)
        keep[places] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pa.array([pack(np.array(places)) for places in dropped.to_pylist()], pa.binary())


@F.arrow_udf(T.StringType())
def _kept_text(text: pa.Array, keep: pa.Array) -> pa.Array:
    def cut(text: str | None, keep: bytes | None) -> str | None:
        if text is None or keep is None:
            return text
        lines = text.split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8))[:len(lines)].tolist()
        return "\n".join([*compress(lines, bits), *lines[len(bits):]])

    return pa.array(map(cut, text.to_pylist(), keep.to_pylist()), pa.string())


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Take the lines out of ``text`` that ``bitmaps`` marks, and add ``n_dropped``."""
    return docs.join(bitmaps.hint("shuffle_hash"), "doc_id", "left") \
        .withColumn("text", _kept_text("text", "keep")) \
        .withColumn("n_dropped", F.coalesce("n_dropped", F.lit(0)).cast("bigint")) \
        .select(*docs.columns, "n_dropped")
