"""Corpus operators on small invented rows, against brute force, round trips and held-out accuracy."""

from __future__ import annotations

import os
import random
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from keyedflow.llm import chats, languages, lines, mixing, nearest, packing, passages, shards, simhash, sketches
from keyedflow.llm.components import connected_components

DOC = "doc_id long, text string, source string"
# Made-up texts: null, empty, white space, no letters, one word, repeated rows and a long line.
ODD = [(1, None, None), (2, "", "a"), (3, " \t\n ", "a"), (4, "12 34 !", "b"), (5, "word", "b"), (5, "word", "b"),
       (6, "lots " * 3000, "b")]


def words(seed: int, count: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count))


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, DOC).withColumn("found", F.lit("clash")).withColumn("hash", F.lit(0))


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOC)


def test_components_follow_chains_and_repeats(spark):
    links = [(i, i + 1) for i in range(10, 60)] + [(3, 2), (2, 3), (7, 7), (-5, 60)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {2: 2, 3: 2, -5: -5, **{i: -5 for i in range(10, 61)}}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_languages_are_told_apart_and_unknown_scripts_rejected(spark, odd, none):
    rows = [(i, words(i, 40, "abcdefg" if i % 2 else "mnopqrs"), "left" if i % 2 else "right") for i in range(60)]
    model = languages.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert [model.predict(words(900 + i, 5, "abcdefg" if i % 2 else "mnopqrs"))[0] for i in range(20)] == ["right", "left"] * 10
    got = {r.doc_id: r for r in languages.identify(odd, model).collect()}
    assert all(got[i].lang_pred == "und" and got[i].score == 0 and not got[i].accepted for i in (1, 2, 3, 4))
    assert not languages.identify(spark.createDataFrame([(1, "привет дорогой мир")], "doc_id long, text string"), model) \
        .first().accepted
    assert languages.identify(none, model).count() == 0


def test_prefix_conversations_collapse(spark):
    # Made-up chat turns: 2 continues 1, 3 equals 2, 4 differs in a role, 5 has gaps and a repeated turn.
    talk = [(1, 0, "user", "hi"), (1, 1, "bot", "yes?"), (2, 0, "user", "hi"), (2, 1, "bot", "yes?"), (2, 2, "user", None),
            (3, 0, "user", "hi"), (3, 1, "bot", "yes?"), (3, 2, "user", None), (4, 0, "bot", "hi"),
            (5, 3, "user", "hi"), (5, 3, "user", "hi"), (5, 9, "bot", "no <|im_end|>"), (None, 0, "user", "lost")]
    df = spark.createDataFrame(talk, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in chats.render(chats.longest_conversations(df)).collect()}
    assert set(got) == {2, 4, 5}
    assert got[5] == (2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>bot\nno <im_end><|im_end|>\n")
    assert chats.longest_conversations(df.limit(0)).count() == 0


@pytest.mark.parametrize("first", [False, True])
def test_repeated_lines_against_brute_force(spark, odd, none, first):
    rng = random.Random(5)
    pool = ["Same", " same ", "SAME\t", "often", "rare", "", "é", "É"]
    docs = [(i, "\n".join(rng.choices(pool[:7] if i % 2 else pool, k=rng.randint(1, 12)))) for i in range(60)]
    df = spark.createDataFrame(docs, "doc_id long, text string")
    spaces = " \t\n\v\f\r"
    key = {line: "".join(c.lower() if c.isascii() else c for c in line.strip(spaces)) for line in pool}
    spread = {k: {d for d, t in docs if k in [key[x] for x in t.split("\n")]} for k in key.values()}
    seen, want = set(), {}
    for d, text in docs:
        kept = []
        for line in text.split("\n"):
            k = key[line]
            if not k or len(spread[k]) < 25 or (first and k not in seen):
                kept.append(line)
            seen.add(k)
        want[d] = "\n".join(kept)
    got = lines.keep_lines(df, lines.repeated_lines(df, 25, keep_first=first))
    assert {r.doc_id: r.text for r in got.collect()} == want
    assert lines.repeated_lines(odd, 2).count() == 0
    assert lines.repeated_lines(none).count() == 0


def test_nearest_equals_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    values = rng.standard_normal((400, 24))
    values[7] = values[9]
    rows = [(i, v.tolist()) for i, v in enumerate(values)] + [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24),
                                                               (903, [None] * 24), (904, [])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest.nearest(df, df.where("vec_id % 20 = 0"), 10).collect()
    for query in range(0, 400, 20):
        scores = (values * values[query]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != query][:10]
        assert [r.vec_id for r in sorted((r for r in got if r.query_id == query), key=lambda r: r.rank)] == best
    assert len(got) == 200


def test_a_new_shard_takes_rows_only_for_itself(spark, odd):
    df = spark.range(20000)
    weights = [1.0, 2.0, 1.0, 0.0]
    moved = df.select(shards.rendezvous_shard("id", weights).alias("old"), shards.rendezvous_shard("id", [*weights, 1.0])
                      .alias("new")).groupBy("old", "new").count().collect()
    assert all(r.old == r.new or r.new == 4 for r in moved)
    share = {s: sum(r["count"] for r in moved if r.old == s) / 20000 for s in range(4)}
    assert abs(share[1] - 0.5) < 0.02 and abs(share[0] - 0.25) < 0.02 and share[3] == 0
    slots = shards.place(odd, "doc_id", [1.0, 1.0]).groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("s"))
    assert all(r.s == list(range(len(r.s))) for r in slots.collect())


@pytest.mark.parametrize("bits", [2, 3])
def test_near_fingerprints_against_brute_force(spark, bits):
    rng = random.Random(bits)
    prints = {rng.getrandbits(64) for _ in range(60)}
    for value in list(prints):
        for _ in range(3):
            prints.add(value ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4))))
    prints = sorted(prints)
    rows = [(i, p - (1 << 64) if p >> 63 else p) for i, p in enumerate(prints)]
    got = simhash.near_pairs(spark.createDataFrame(rows, "id long, fingerprint long"), bits).collect()
    want = {(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= bits}
    assert {(max(r), min(r)) for r in got} == want and len(got) == len(want)


def test_near_fingerprints_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(1000).select("id", F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    simhash.near_pairs(spark.read.parquet(f"{tmp_path}/prints")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_near_copies_of_odd_texts(odd, none):
    got = {r.doc_id: r.component_id for r in simhash.near_copies(odd).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6}
    assert simhash.near_copies(none).count() == 0


def differing(df):
    """``pair`` and the number of paragraphs that differ between ``x`` and ``y``, and their likeness."""
    sets = df.select("pair", sketches.paragraph_digests(F.col("x")).alias("a"), sketches.paragraph_digests(F.col("y")).alias("b"))
    sets = sets.withColumn("n", sketches.count_differences(
        F.col("a"), F.col("b"), sketches.sketch(F.col("a")), sketches.sketch(F.col("b"))))
    plain = F.size(F.array_except("a", "b")) + F.size(F.array_except("b", "a"))
    return sets.select("pair", "n", plain.alias("plain"), sketches.likeness(F.col("n"), F.col("a"), F.col("b")).alias("near")).collect()


def test_sketches_recover_all_differences(spark):
    rng = random.Random(1)
    # Texts that share lines and have up to 800 of their own, and null, empty and equal ones.
    pairs = [(-1, "", ""), (-2, "", "a"), (-3, "a b\nc", "c\na b")]
    for i, size in enumerate([1, 3, 5, 8, 12, 16, 20, 30, 400]):
        both, own, other = ([str(rng.getrandbits(60)) for _ in range(size)] for _ in range(3))
        pairs.append((i, "\n".join(both + own), "\n".join(both + other)))
    rows = differing(spark.createDataFrame(pairs, "pair long, x string, y string"))
    assert all(r.n == r.plain for r in rows) and len(rows) == len(pairs)
    assert {r.pair: r.n for r in rows}[-3] == 0


def test_half_of_a_single_line_is_recognised(spark):
    kept, old, new = words(1, 200), words(2, 200), words(3, 200)
    # Made-up text without spaces.
    signs = ["".join(map(chr, random.Random(seed).choices(range(0x4E00, 0x9FA0), k=200))) for seed in (4, 5, 6)]
    pairs = [(0, f"{kept} {old}", f"{kept} {new}"), (1, f"{old} {kept}", f"{new} {kept}"), (2, old, new),
             (3, signs[0] + signs[1], signs[0] + signs[2])]
    got = {r.pair: r.near for r in differing(spark.createDataFrame(pairs, "pair long, x string, y string"))}
    assert got[2] == 0
    assert all(0.2 < got[i] < 0.45 for i in (0, 1, 3))


def test_a_passage_is_found_inside_other_texts(spark, odd, none):
    shared = words(77, 60)
    docs = [(i, f"{words(i, 80)} {shared} {words(100 + i, 80)}" if i < 3 else words(i, 200)) for i in range(12)]
    got = passages.repeated_passages(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r.doc_id for r in got} == {0, 1, 2}
    assert all(80 <= r.first_word and r.first_word + r.n_words <= 140 for r in got)
    assert {r.doc_id for r in got if r.keep} == {0}
    assert passages.repeated_passages(odd).count() == 0
    assert passages.repeated_passages(none).count() == 0


def test_packing_covers_every_token_once(spark, odd, none):
    df = spark.createDataFrame([(i, words(i, i * 7)) for i in range(200)], "doc_id long, text string")
    pieces = packing.token_pieces(df.unionByName(odd.select("doc_id", "text")), 256)
    packed = packing.pack(pieces, 256, pieces_per_part=50).collect()
    total = sum(r.length for r in packed)
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for places in by_sequence.values():
        places.sort()
        assert places[0][0] == 0 and sum(places[-1]) <= 256 and all(a + n == b for (a, n), (b, _) in pairwise(places))
    assert len(by_sequence) <= 1.02 * total / 256 + 1
    assert packing.pack(packing.token_pieces(none)).count() == 0


def test_bin_bound_is_never_above_a_packing():
    rng = random.Random(2)
    for _ in range(100):
        lengths = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 30))), reverse=True)
        assert packing.least_bins([lengths.count(n) for n in range(21)], 20) <= max(packing.best_fit(lengths, 20)) + 1
    assert packing.least_bins([3 if n == 11 else 0 for n in range(21)], 20) == 3


def test_ids_are_those_of_the_json_file():
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.Encoder()
    for text in ("", "It's  two\n\n spaces \t", "naïve 日本語 🙂 <|endoftext|>", words(1, 300), "a" * 3000, "\x00 x  y",
                 "a" + " " * 2_000_000 + "b", "\n" * 1_000_000, "x" + "\n " * 60_000):
        assert list(encode(text)) == plain.encode(text, add_special_tokens=False).ids


def test_mix_meets_targets_and_repeats(spark, odd, none):
    rows = [(i, "w " * (i % 40), "big" if i % 10 else "small") for i in range(4000)]
    df = spark.createDataFrame(rows, DOC)
    got = mixing.mix(df).collect()
    assert sorted(got) == sorted(mixing.mix(df.repartition(7)).collect())
    assert max(r.copies for r in got) <= 3
    for target in {r.target for r in got}:
        assert abs(sum(r.size * r.copies for r in got if r.target == target) / target - 1) < 0.02
    assert sum({r.source_size: r.target for r in got}.values()) == pytest.approx(sum(r.size for r in got))
    assert mixing.mix(odd).count() == len(ODD)
    assert mixing.mix(none).count() == 0
