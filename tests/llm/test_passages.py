"""Shared passages planted in invented texts: how many are found, and what is left alone."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from keyedflow.llm import passages


@pytest.fixture(scope="module")
def found_shares(spark):
    """Share of planted passages of which both documents report a piece, by passage length and changed words."""
    rng = random.Random(12)
    vocabulary = [f"w{i}" for i in range(3000)]

    def words(n):
        return rng.choices(vocabulary, k=n)

    # Pairs of made-up texts that share one passage, after other words of their own.
    docs, planted = [], {}
    for length, changes in [(51, 0), (60, 1), (40, 0), (30, 0)]:
        for _ in range(150):
            passage = words(length)
            for copy in range(2):
                start = rng.randrange(20, 60)
                docs.append((len(docs), " ".join([*words(start), *passage, *words(40)])))
                planted[docs[-1][0]] = (length, changes, start, start + length)
                if changes and not copy:
                    passage = list(passage)
                    passage[rng.randrange(length)] = "changed"
    clean = [(100_000 + i, " ".join(words(200))) for i in range(100)]
    got = passages.repeated_passages(spark.createDataFrame(docs + clean, "doc_id long, text string")).collect()
    hit = set()
    for row in got:
        _, _, start, end = planted[row.doc_id]  # fails on a clean document
        # Pieces need not be equal, so one may reach past the passage a little.
        inside = min(end, row.first_word + row.n_words) - max(start, row.first_word)
        assert inside >= 0.7 * row.n_words
        hit.add(row.doc_id)
    shares = {}
    for doc, (length, changes, *_) in planted.items():
        if doc % 2 == 0:
            shares.setdefault((length, changes), []).append({doc, doc + 1} <= hit)
    return {kind: sum(some) / len(some) for kind, some in shares.items()}


@pytest.mark.parametrize("kind,least", [((51, 0), 0.97), ((60, 1), 0.95), ((40, 0), 0.85), ((30, 0), 0.5)])
def test_planted_passages_are_found(found_shares, kind, least):
    assert found_shares[kind] >= least, found_shares


def cut(texts):
    """Per text, first word, length, shingles and surroundings of each piece."""
    pieces = passages.cut_pieces(pa.array(texts, pa.binary()))
    own, sizes = passages.shingle_sets(pieces)
    around, stretches = passages.surroundings(pieces, passages.LEAST_WORDS)
    columns = [pieces.starts - pieces.text_starts, pieces.lengths,
               *(np.split(values, np.cumsum(counts)[:-1]) for values, counts in [(own, sizes), (around, stretches)] if len(counts))]
    found = [[] for _ in texts]
    for text, *piece in zip(pieces.texts, *columns):
        found[text].append([np.asarray(part).tolist() for part in piece])
    return found


def test_texts_are_cut_together_as_each_alone():
    rng = random.Random(3)
    # Made-up texts: some blank, some too short, some with bytes that are no UTF-8 and all kinds of white space.
    words, spaces = [b"A", b"\xff", b"\xc3\x84", b"\xc2\xa0", *(b"w%d" % i for i in range(60))], [b" ", b"  ", b"\n", b"\t\r\x0b\x0c"]
    texts = [b"", b" \n", b"one", b" one two three four ", b"one two three four five"] + [
        b"".join(rng.choice(words) + rng.choice(spaces) for _ in range(n)) for n in [5, 19, 20, 21, 80, 400]]
    together = cut(texts)
    assert together == [cut([text])[0] for text in texts]
    assert [len(pieces) > 0 for pieces in together[:5]] == [False] * 4 + [True]
    assert cut([b" ".join(texts[-1].upper().split())]) == together[-1:]


def test_each_different_word_is_hashed_once(monkeypatch):
    hashed, digest = [], passages.xxh3_64_intdigest
    monkeypatch.setattr(passages, "xxh3_64_intdigest", lambda word: hashed.append(word) or digest(word))
    passages.cut_pieces(pa.array([b"the cat and the dog and The bird", b"the bird and the cat"], pa.binary()))
    assert sorted(hashed) == [b"and", b"bird", b"cat", b"dog", b"the"]


def test_a_long_text_is_cut_without_many_others(monkeypatch):
    monkeypatch.setattr(passages, "PART_BYTES", 10)
    batch = pa.RecordBatch.from_arrays([pa.array(range(6)), pa.array([b"a" * n for n in [4, 4, 4, 50, 0, 3]], pa.binary())], ["doc_id", "text"])
    parts = list(passages._parts([batch, batch.slice(0, 0)]))
    assert pa.Table.from_batches(parts).equals(pa.Table.from_batches([batch]))
    assert all(sum(map(len, part.column(1).to_pylist()[1:])) < 10 for part in parts)


def test_null_and_repeated_rows(spark):
    """A text without an id, an id without a text and rows that come twice are no second document."""
    rng = random.Random(4)
    shared, alone, nameless = (" ".join(rng.choices([f"w{i}" for i in range(3000)], k=80)) for _ in range(3))
    rows = [(1, shared), (2, shared), (2, shared), (3, alone), (3, alone), (4, nameless), (None, nameless), (5, None), (6, ""), (7, " ")]
    got = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    places = {doc: sorted(row.first_word for row in got if row.doc_id == doc) for doc in {row.doc_id for row in got}}
    assert set(places) == {1, 2}
    assert places[2] == sorted(places[1] * 2)
    assert {row.doc_id for row in got if row.keep} == {1}
