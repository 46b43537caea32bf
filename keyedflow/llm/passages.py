"""Finding passages that several documents share, also with small changes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh3_64_intdigest

from keyedflow.llm.components import bucket_components, bucket_spokes
from keyedflow.llm.staging import staged

SHINGLE_WORDS = 5
LEAST_JACCARD = 0.8
# Share of pairs at that similarity which meet in a bucket.
RECALL = 0.98
ROWS_PER_BAND = 2
# A cut falls on a word pair whose hash is the lowest among so many on either side.
REACH = 6
# Words that the repeated pieces of a passage have together.
LEAST_WORDS = 20
# A piece with fewer words of its own is looked at together with the text around it, this many words further each time.
STRIDE = 3
# Text that is cut at once; a longer text is cut by itself or with what fits in beside it.
PART_BYTES = 1 << 20
# Size of the bitmap that spares pieces without a partner a shuffle.
FILTER_BITS = 27


def tune_bands(similarity: float = LEAST_JACCARD, recall: float = RECALL, rows: int = ROWS_PER_BAND) -> int:
    """Fewest bands of ``rows`` minima in which two texts of this similarity collide at least once so often."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - similarity**rows)))


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class Pieces(NamedTuple):
    """Pieces of several texts, whose words stand in one row with a gap after each text."""

    texts: np.ndarray  # number of the text that holds each piece
    starts: np.ndarray  # place of the first word
    lengths: np.ndarray  # words
    text_starts: np.ndarray
    text_ends: np.ndarray
    shingles: np.ndarray  # hash of the five words from each place on


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, one text after the other, and how many each text has.

    Letters A-Z count as lower case. Blank texts have one empty word. Each
    different word is hashed once.
    """
    lower = pc.ascii_lower(pc.ascii_trim_whitespace(texts.cast(pa.binary()).view(pa.string())))
    words = pc.ascii_split_whitespace(lower)
    coded = words.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxh3_64_intdigest, coded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False)), np.uint64)
    return hashes[coded.indices.to_numpy()], words.value_lengths().to_numpy().astype(np.int64)


def cut_pieces(texts: pa.Array) -> Pieces:
    """Cut texts into short paragraphs where their own words say so.

    A passage gets the same cuts, but for its ends, in whatever text it stands.
    """
    hashes, counts = word_hashes(texts)
    # Gaps keep a text's words out of the reach of the next one's.
    ends = np.cumsum(counts + REACH)
    filled = np.zeros(ends[-1] + REACH, bool)
    filled[np.arange(len(hashes)) + np.repeat(np.arange(1, len(counts) + 1) * REACH, counts)] = True
    words = np.zeros(len(filled), np.uint64)
    words[filled] = hashes
    factor = np.uint64(0x9E3779B97F4A7C15)
    shingles = words[:len(words) - SHINGLE_WORDS + 1]
    for i in range(1, SHINGLE_WORDS):
        shingles = shingles * factor + words[i:len(words) - SHINGLE_WORDS + 1 + i]
    pairs = np.where(filled[:-1] & filled[1:], _mix(words[:-1] * factor + words[1:]), np.iinfo(np.uint64).max)
    # Lowest of REACH neighbours from each place on, by doubling.
    near = np.minimum(pairs[:-1], pairs[1:])
    near = np.minimum(np.minimum(near[:-4], near[2:-2]), near[4:])
    middle = pairs[REACH:-REACH]
    cuts = np.zeros(len(words), bool)
    cuts[REACH:REACH + len(middle)] = (middle < near[:len(middle)]) & (middle <= near[REACH + 1:])
    cuts[ends - counts] = True
    starts = np.flatnonzero(cuts)
    inside = np.searchsorted(ends, starts, "right")
    lengths = np.minimum(np.append(starts[1:], len(words)), ends[inside]) - starts
    long = lengths >= SHINGLE_WORDS
    inside = inside[long]
    return Pieces(inside, starts[long], lengths[long], (ends - counts)[inside], ends[inside], _mix(shingles))


def band_hashes(shingles: np.ndarray, starts: np.ndarray, lengths: np.ndarray, bands: int) -> np.ndarray:
    """MinHash bucket of every piece in each band."""
    # Shingles that reach into the next piece count for none.
    inside = np.column_stack([starts, starts + lengths - SHINGLE_WORDS + 1]).ravel()
    buckets = np.empty((len(starts), bands), np.uint64)
    for band in range(bands):
        mixed = np.full(len(starts), band + 1, np.uint64)
        for row in range(ROWS_PER_BAND):
            # Shingles are mixed already, so an odd factor is enough to order them anew.
            factor = np.uint64(0x9E3779B97F4A7C15 * (2 * (band * ROWS_PER_BAND + row) + 1) % (1 << 64))
            lowest = np.minimum.reduceat(shingles * factor, inside)[::2]
            mixed = _mix(mixed * np.uint64(0xC2B2AE3D27D4EB4F) + lowest)
        buckets[:, band] = mixed
    return buckets.view(np.int64)


def shingle_sets(pieces: Pieces) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of every piece in ascending order, one piece after the other, and how many each has."""
    sizes = pieces.lengths - SHINGLE_WORDS + 1
    piece = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(piece)) + np.repeat(pieces.starts - np.cumsum(sizes) + sizes, sizes)
    values = pieces.shingles.view(np.int64)[place]
    order = np.lexsort((values, piece))
    values = values[order]
    new = np.append(True, (values[1:] != values[:-1]) | (piece[1:] != piece[:-1]))[:len(values)]
    return values[new], np.bincount(piece[new], minlength=len(sizes))


def surroundings(pieces: Pieces, least_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the stretches of ``least_words`` words that hold a whole piece, at every third word.

    They start at the same words of the piece in any text. None is needed for
    a piece that is long enough itself. Returns the hashes, one piece after
    the other, and how many each has.
    """
    back = np.arange(0, least_words + 1 - SHINGLE_WORDS, STRIDE)
    firsts = pieces.starts[:, None] - back
    wanted = (back <= least_words - pieces.lengths[:, None]) & (pieces.lengths < least_words)[:, None] \
        & (firsts >= pieces.text_starts[:, None]) & (firsts + least_words <= pieces.text_ends[:, None])
    firsts = firsts[wanted]
    # Shingles side by side cover the stretch; the last one may overlap.
    mixed = np.full(len(firsts), least_words, np.uint64)
    for place in [*range(0, least_words - SHINGLE_WORDS, SHINGLE_WORDS), least_words - SHINGLE_WORDS]:
        mixed = _mix(mixed * np.uint64(0xC2B2AE3D27D4EB4F) + pieces.shingles[firsts + place])
    return mixed.view(np.int64), wanted.sum(axis=1)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into parts whose texts after the first have under PART_BYTES together."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch.column(1)).to_numpy().astype(np.int64)) // PART_BYTES
        limits = [0, *(np.flatnonzero(np.diff(part)) + 1), len(part)]
        for start, end in zip(limits, limits[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def band_rows(docs: DataFrame, bands: int) -> DataFrame:
    """Return ``bucket, doc_id`` for every band of every piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pieces = cut_pieces(batch.column(1))
            buckets = band_hashes(pieces.shingles, pieces.starts, pieces.lengths, bands)
            yield pa.RecordBatch.from_arrays(
                [pa.array(buckets.ravel()), batch.column(0).take(pa.array(np.repeat(pieces.texts, bands)))], ["bucket", "doc_id"])

    return docs.mapInArrow(run, T.StructType([T.StructField("bucket", T.LongType()), docs.schema["doc_id"]]))


def _lists(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()), pa.array(values))


def shared_pieces(docs: DataFrame, wanted: np.ndarray, bands: int, least_words: int) -> DataFrame:
    """Return the pieces with a bucket in the bitmap ``wanted``, with all buckets, shingles and surroundings."""
    bits = np.uint64(len(wanted) * 64 - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            pieces = cut_pieces(batch.column(1))
            buckets = band_hashes(pieces.shingles, pieces.starts, pieces.lengths, bands)
            place = buckets.view(np.uint64) & bits
            hit = (wanted[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1)).any(axis=1)
            pieces = Pieces(*(column[hit] for column in pieces[:-1]), pieces.shingles)
            own, sizes = shingle_sets(pieces)
            ends = np.cumsum(sizes)
            contents = np.fromiter((xxh3_64_intdigest(own[start:end]) for start, end in zip(ends - sizes, ends)), np.uint64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(pieces.texts)), pa.array(pieces.starts - pieces.text_starts),
                 pa.array(pieces.lengths), pa.array(contents.view(np.int64)),
                 _lists(buckets[hit].ravel(), np.full(len(sizes), bands)), _lists(own, sizes),
                 _lists(*surroundings(pieces, least_words))],
                ["doc_id", "first_word", "n_words", "content", "buckets", "shingles", "around"])

    return docs.mapInArrow(run, T.StructType([
        docs.schema["doc_id"], T.StructField("first_word", T.LongType()), T.StructField("n_words", T.LongType()),
        T.StructField("content", T.LongType()), T.StructField("buckets", T.ArrayType(T.LongType())),
        T.StructField("shingles", T.ArrayType(T.LongType())), T.StructField("around", T.ArrayType(T.LongType()))]))


def close_pairs(sets: DataFrame, least_jaccard: float) -> DataFrame:
    """Pairs of sets from different components that may reach a Jaccard similarity; none that does is missing.

    Takes ``id, component, shingles`` and returns ``a, b``. Each set is put in
    order, its rarest shingles first. Two sets whose first common shingle
    comes after p others in one set of size n, and after q in the other, have
    at most n - p of at least n + q shingles in common. So only the first few
    shingles, with the places where a partner may have them, need to meet, and
    text that many sets share comes last.
    """
    single = sets.select("id", "component", F.explode("shingles").alias("shingle"))
    counts = single.groupBy("shingle").agg(F.count("*").alias("n"))
    # Only as many shingles as one piece has are gathered.
    ordered = single.join(counts, "shingle").groupBy("id", "component") \
        .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("ordered"))
    size = F.size("ordered")
    first = ordered.select("id", "component", size.alias("size"), F.posexplode(F.slice(
        "ordered", F.lit(1), F.floor(size * (1 - least_jaccard) + 1e-9).cast("int") + 1)).alias("own", "item"))
    meeting = first.where("item.n > 1").select("id", "component", F.col("item.shingle").alias("shingle"), "own", F.explode(
        F.sequence(F.lit(0), F.floor((F.col("size") - F.col("own")) / least_jaccard - F.col("size") + 1e-9).cast("int")))
        .alias("other"))
    left = meeting.select("shingle", F.col("own").alias("p"), F.col("other").alias("q"),
                          F.col("id").alias("a"), F.col("component").alias("ca"))
    right = meeting.select("shingle", F.col("other").alias("p"), F.col("own").alias("q"),
                           F.col("id").alias("b"), F.col("component").alias("cb"))
    return left.join(right, ["shingle", "p", "q"]).where("ca < cb").select("a", "b").distinct()


def repeated_passages(docs: DataFrame, least_jaccard: float = LEAST_JACCARD, least_words: int = LEAST_WORDS) -> DataFrame:
    """Find text that at least two documents share.

    Takes ``doc_id`` and ``text``. Texts are cut into short pieces by content,
    so a passage is found inside any other text. Pieces from different
    documents are linked if the sets of their five-word shingles have a
    Jaccard similarity of ``least_jaccard`` or more, and linked pieces make a
    cluster. Returns one row per repeated piece: ``doc_id, first_word,
    n_words, cluster, keep``, where words are counted from 0 and ``keep`` is
    true for the first piece of a cluster. Adjoining repeated pieces count as
    one passage. One with under ``least_words`` words is left out unless the
    text around it is also shared, to at least that length: the pieces at the
    ends of a passage hold other words in each text and never match.

    Null texts, null ids and texts under five words have no pieces. Rows that
    repeat a doc_id count as one document and repeat its pieces.
    """
    bands = tune_bands(least_jaccard)
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", F.col("text").cast("binary"))
    shared = staged(band_rows(texts, bands).groupBy("bucket").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"))
                    .where("lo < hi").select("bucket"), "shared-buckets")
    # At most 2 ** (FILTER_BITS - 6) rows, however many buckets there are.
    place = F.col("bucket").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    words = shared.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), place.bitwiseAND(F.lit(63)).cast("int"))).alias("bits")).toArrow()
    wanted = np.zeros(1 << FILTER_BITS - 6, np.int64)
    wanted[words["word"].to_numpy()] = words["bits"].to_numpy()
    pieces = staged(shared_pieces(texts, wanted.view(np.uint64), bands, least_words), "pieces")

    # Equal pieces are one member, so buckets hold different texts only.
    spokes = bucket_spokes(pieces.select(F.explode("buckets").alias("bucket"), F.col("content").alias("id")))
    compared = spokes.select(F.col("id").alias("content")).union(spokes.select("head")).distinct()
    sets = staged(pieces.select("content", "shingles").join(compared.hint("shuffle_hash"), "content", "left_semi")
                  .groupBy("content").agg(F.first("shingles").alias("shingles")), "shingles")

    def verify(pairs: DataFrame) -> DataFrame:
        left = sets.select(F.col("content").alias("a"), F.col("shingles").alias("x"))
        right = sets.select(F.col("content").alias("b"), F.col("shingles").alias("y"))
        common = F.size(F.array_intersect("x", "y"))
        return pairs.join(left, "a").join(right, "b") \
            .where(common >= least_jaccard * (F.size("x") + F.size("y") - common)).select("a", "b")

    def rest_pairs(rest: DataFrame) -> DataFrame:
        return close_pairs(rest.join(sets.withColumnRenamed("content", "id"), "id"), least_jaccard)

    found = bucket_components(spokes, verify, rest_pairs)
    named = pieces.drop("buckets", "shingles").join(found.withColumnRenamed("id", "content"), "content", "left") \
        .withColumn("cluster", F.coalesce("component", "content")).drop("content", "component")
    several = named.groupBy("cluster").agg(
        F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"),
        F.min(F.struct("doc_id", "first_word")).alias("first")).where("lo < hi").select("cluster", "first")
    repeated = named.join(several, "cluster").withColumn(
        "keep", F.struct("doc_id", "first_word") == F.col("first")).drop("first")
    order = Window.partitionBy("doc_id").orderBy("first_word")
    apart = F.col("first_word") > F.max(F.col("first_word") + F.col("n_words")).over(
        order.rowsBetween(Window.unboundedPreceding, -1))
    run = repeated.withColumn("apart", apart.cast("int")).withColumn("run", F.coalesce(F.sum("apart").over(order), F.lit(0)))
    summed = staged(run.withColumn("together", F.sum("n_words").over(Window.partitionBy("doc_id", "run"))), "runs")
    # What is too short by itself counts if the words around it are the same in another document, too.
    stretches = summed.select("doc_id", "first_word", "together", F.explode("around").alias("stretch"))
    wider = stretches.groupBy("stretch").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).where("lo < hi").select("stretch")
    held = stretches.where(F.col("together") < least_words).join(wider.hint("shuffle_hash"), "stretch", "left_semi").select("doc_id", "first_word").distinct()
    return summed.where(F.col("together") >= least_words).unionByName(
        summed.where(F.col("together") < least_words).join(held, ["doc_id", "first_word"], "left_semi")) \
        .select("doc_id", "first_word", "n_words", "cluster", "keep")
