"""Packing tokenised documents into fixed-length training sequences."""

from __future__ import annotations

import base64
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedflow.llm.staging import staged

SEQUENCE = 1024
END_ID = 2
END_MARK = "<|endoftext|>"
LONG_WHITE = 100_000
WHITE = re.compile(rf"\s{{{LONG_WHITE}}}")
# Pieces that one packing task takes; more pieces make more tasks.
PIECES_PER_PART = 100_000
# How a text splits into words before byte pairs are merged.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

PIECES = "doc_id {}, piece int, start bigint, length bigint, ids_crc32 bigint"


def load_tokenizer(folder: str | None = None) -> tiktoken.Encoding:
    """Byte-pair tokenizer of ``byte_bpe_50k`` in ``folder`` (default: the variable TOKENIZER_DIR).

    Reads the rank file, which gives the same ids as the JSON file of that name
    and encodes several times faster. Special tokens in a text are plain text here.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe_50k", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})


class Encoder:
    """Text to token ids, as ``tokenizers`` gives them with ``byte_bpe_50k.json`` and no special tokens added.

    The faster encoder overflows its stack on very long white space and takes
    the end mark for plain text; texts that hold either go to ``tokenizers``.
    """

    def __init__(self, folder: str | None = None) -> None:
        self.folder = folder or os.environ["TOKENIZER_DIR"]
        self.fast = load_tokenizer(self.folder).encode_ordinary
        self.exact: Tokenizer | None = None

    def __call__(self, text: str) -> list[int]:
        if END_MARK not in text and (len(text) < LONG_WHITE or not WHITE.search(text)):
            return self.fast(text)
        if self.exact is None:
            self.exact = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return self.exact.encode(text, add_special_tokens=False).ids


def token_pieces(docs: DataFrame, sequence: int = SEQUENCE, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise every document, add the end id, and cut those longer than a sequence.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32``. All
    pieces of a cut document but the first are ``sequence`` long. A null text
    counts as empty and gives one piece with the end id alone.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(tokenizer_dir)
        for batch in batches:
            rows, pieces, starts, lengths, sums = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                ids = array("I", encode(text or ""))
                ids.append(END_ID)
                start, end, piece = 0, len(ids) % sequence or sequence, 0
                end = min(end, len(ids))
                while start < len(ids):
                    rows.append(row)
                    pieces.append(piece)
                    starts.append(start)
                    lengths.append(end - start)
                    sums.append(zlib.crc32(ids[start:end].tobytes()))
                    start, end, piece = end, end + sequence, piece + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(pieces, pa.int32()),
                 pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, PIECES.format(kind))


def best_fit(lengths: list[int], sequence: int) -> list[int]:
    """Best-fit decreasing: the bin of each length, given longest first.

    Bins are kept by free space, and a number's set bits say which amounts of
    free space occur, so each item takes constant time.
    """
    free: list[list[int]] = [[] for _ in range(sequence + 1)]
    occurs, made, bins = 0, 0, []
    for length in lengths:
        fitting = occurs >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = free[space].pop()
            if not free[space]:
                occurs &= ~(1 << space)
        else:
            space, chosen, made = sequence, made, made + 1
        bins.append(chosen)
        rest = space - length
        if rest:
            free[rest].append(chosen)
            occurs |= 1 << rest
    return bins


def least_bins(counts: list[int], sequence: int) -> int:
    """Lower bound on the bins for ``counts[length]`` items of each length, by dual feasible functions.

    For a cut ``k`` up to half a sequence, items longer than ``sequence - k``
    count as a whole bin, items shorter than ``k`` as nothing, and the others
    as their length. No bin holds more than one sequence of such lengths, so
    their total is a valid bound; the best cut gives the bound.
    """
    total = sum(length * count for length, count in enumerate(counts))
    best = -(-total // sequence)
    for k in range(1, sequence // 2 + 1):
        # Lengths k - 1 drop out; lengths sequence - k + 1 now take a whole bin.
        total -= (k - 1) * counts[k - 1]
        total += (k - 1) * counts[sequence - k + 1]
        best = max(best, -(-total // sequence))
    return best


def pack_part(rows: pd.DataFrame, sequence: int) -> pd.DataFrame:
    """Pack the pieces of one part and mark them with the part's gap above its lower bound."""
    rows = rows.sort_values(["length", "row"], ascending=[False, True])
    lengths = rows["length"].tolist()
    counts = [0] * (sequence + 1)
    for length in lengths:
        counts[length] += 1
    rows["bin"] = best_fit(lengths, sequence)
    rows["gap"] = rows["bin"].max() + 1 - least_bins(counts, sequence)
    by_bin = rows.groupby("bin")["length"]
    rows["offset"] = by_bin.cumsum() - rows["length"]
    rows["filled"] = by_bin.transform("sum")
    return rows


def pack(pieces: DataFrame, sequence: int = SEQUENCE, pieces_per_part: int = PIECES_PER_PART) -> DataFrame:
    """Put pieces into as few sequences of at most ``sequence`` tokens as possible.

    ``pieces`` has ``length`` from 1 to ``sequence``; its other columns are
    kept, and repeated rows are pieces of their own. Adds ``sequence_id``
    (bigint) and ``offset``, the piece's place there, gapless from 0.

    Pieces are dealt to parts of bounded size by hash, and each part is packed
    by best-fit decreasing. A lower bound tells whether a part's number of
    sequences can fall at all. The unfilled sequences of parts where it can
    are broken up, exchanged between these parts and packed again, for as long
    as that saves sequences.
    """
    kept = pieces.columns
    for name in ("row", "part", "level", "bin", "gap", "filled", "offset", "sequence_id"):
        if name in kept:
            raise ValueError(f"pieces already has a column {name}")
    rows = staged(pieces.withColumn("row", F.monotonically_increasing_id()), "pieces")

    def packed(todo: DataFrame, level: int) -> tuple[DataFrame, int]:
        parts = max(1, -(-todo.count() // pieces_per_part))
        todo = todo.select("row", "length", F.pmod(F.xxhash64("row", F.lit(level)), F.lit(parts)).alias("part"))
        schema = "row bigint, length bigint, part bigint, bin bigint, gap bigint, offset bigint, filled bigint"
        out = todo.groupBy("part").applyInPandas(
            lambda part: pack_part(part, sequence), schema)
        return staged(out.withColumn("level", F.lit(level).cast("bigint")), "packed"), parts

    last, parts = packed(rows, 0)
    done = []
    level = 0
    while parts > 1:
        loose = F.expr(f"gap > 0 and filled < {sequence}")
        used, tokens = last.where(loose).agg(F.count_if(F.expr("offset = 0")), F.coalesce(F.sum("length"), F.lit(0))).first()
        if used <= -(-tokens // sequence):
            break
        level += 1
        again, parts = packed(last.where(loose), level)
        if again.where("offset = 0").count() >= used:
            break
        done.append(last.where(~loose))
        last = again
    for part in done:
        last = last.unionByName(part)
    number = F.expr("shiftleft(level, 56) | shiftleft(part, 32) | bin").alias("sequence_id")
    return rows.join(last.select("row", number, "offset"), "row").select(*kept, "sequence_id", "offset")
