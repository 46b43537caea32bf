"""Document fingerprints that tell which paragraphs differ between two versions.

A fingerprint is an invertible sketch: a fixed number of cells, each the
exclusive-or of the paragraph digests that hash to it. Subtracting two
sketches cancels the paragraphs both texts have. A cell left with one digest
reveals it, and taking that digest out of its other cells reveals more, until
all cells are empty. Too many differences leave no such cell; the digests are
then spread over more cells, as often as it takes.

Everything here is built from column expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every digest has one cell in each of three tables of so many cells.
TABLE_CELLS = 16
TABLES = 3
# With fewer empty cells than this, a difference holds too many digests to be told apart.
LEAST_EMPTY = 5
# Where one sketch doesn't do, several share the digests, each with as many as it mostly tells apart. One that can't is
# drawn anew with other tables.
RETRY_TABLES = (8, 16, 16)
EASY_LOAD = 11
DEAL = 8
# Where all that fails, the digests are dealt to twice as many sketches, at most so many times.
RETRIES = 12
# A word ends after white space or punctuation, and after every letter of scripts written without spaces.
# The first test is quick and spares most letters the second.
WORD_END = (r"(?<=[^a-zA-Z])"
            r"(?<=[\s\p{P}\p{IsIdeographic}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}])")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def paragraph_digests(text: Column) -> Column:
    """Digest of every different short paragraph of ``text``; none reaches over a line break.

    A paragraph ends with its line, or after a word whose hash says so: one
    word in sixteen. These cuts move with the words, so an edit changes only the
    paragraphs that it touches. Every 64th word also ends one, for texts that
    repeat a few words.

    The upper 40 bits are a hash of the paragraph, the lower 24 a check of
    them, so that a mix of several digests is not taken for one.
    """
    def cut(word: Column, place: Column) -> Column:
        ends = (F.shiftrightunsigned(F.xxhash64(word), 24) % 16 == 0) | (place % 64 == 63)
        return F.when(ends, F.concat(word, F.lit("\n"))).otherwise(word)

    paragraphs = F.split(F.array_join(F.transform(F.split(text, WORD_END), cut), ""), "\n")
    hashed = F.transform(F.array_distinct(paragraphs), lambda paragraph: F.shiftrightunsigned(F.xxhash64(paragraph), 24))
    return F.array_distinct(F.transform(hashed, lambda h: F.shiftleft(h, 24).bitwiseOR(_check(h))))


def _check(upper: Column) -> Column:
    return F.xxhash64(upper).bitwiseAND(F.lit(0xFFFFFF))


def _is_digest(cell: Column) -> Column:
    return (cell != 0) & (_check(F.shiftrightunsigned(cell, 24)) == cell.bitwiseAND(F.lit(0xFFFFFF)))


def _cells_of(digest: Column, table: int, seed: int) -> Column:
    """The digest's cell in each table, as one number with a bit for every cell."""
    spread = F.xxhash64(digest, F.lit(seed))
    bits = [F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.shiftrightunsigned(spread, 16 * t).bitwiseAND(
        F.lit(table - 1)) + t * table).cast("int")) for t in range(TABLES)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2])


def _toggle(table: int, seed: int) -> Callable[[Column, Column], Column]:
    """Put a digest into its cells, or take it out."""
    def toggle(cells: Column, digest: Column) -> Column:
        return _with(_cells_of(digest, table, seed), lambda places: F.transform(cells, lambda cell, i: F.when(
            F.call_function("shiftrightunsigned", places, i).bitwiseAND(F.lit(1)) == 1, cell.bitwiseXOR(digest)).otherwise(cell)))

    return toggle


def sketch(digests: Column, table: int = TABLE_CELLS, seed: int = 1) -> Column:
    """Cells of a set of digests: three tables of ``table`` cells each."""
    return F.aggregate(digests, F.array_repeat(F.lit(0).cast("bigint"), TABLES * table), _toggle(table, seed))


def difference(a: Column, b: Column, most: Column, table: int = TABLE_CELLS, seed: int = 1) -> Column:
    """The digests that only one of two sketches holds, or null if they can't all be recovered.

    ``most`` is the largest possible number of them.
    """
    def state_of(cells: Column, found: Column) -> Column:
        return F.struct(cells.alias("cells"), found.alias("found"),
                        F.array_distinct(F.filter(cells, _is_digest)).alias("alone"))

    def peel(state: Column, _: Column) -> Column:
        # All lone digests leave at once, so a few steps do the work and the others cost nothing.
        return F.when(F.size(state["alone"]) == 0, state).otherwise(_with(
            F.aggregate(state["alone"], state["cells"], _toggle(table, seed)),
            lambda cells: state_of(cells, F.concat(state["found"], state["alone"]))))

    start = _with(F.zip_with(a, b, lambda x, y: x.bitwiseXOR(y)),
                  lambda cells: state_of(cells, F.array().cast("array<bigint>")))
    steps = F.array_repeat(F.lit(0), F.least(most, F.lit(TABLES * table)))
    end = F.aggregate(steps, start, peel)
    return F.transform(F.array(end), lambda s: F.when(~F.exists(s["cells"], lambda c: c != 0), s["found"]))[0]


def _differing_in(a: Column, b: Column, sketches: Column) -> Column:
    """Number of digests in only one of two sets, from ``sketches`` pairs of sketches; null if one can't be told."""
    def dealt(sets: Column, parts: Column, shift: int) -> Column:
        return F.transform(F.sequence(F.lit(0), parts - 1), lambda part: F.struct(*(F.filter(
            sets[name], lambda d: F.shiftrightunsigned(F.xxhash64(d, sketches), shift) % parts == part).alias(name) for name in "ab")))

    # Two steps of dealing take few looks at each digest.
    heaps = dealt(F.struct(a.alias("a"), b.alias("b")), F.ceil(sketches / DEAL).cast("int"), 32)
    pairs = F.flatten(F.transform(heaps, lambda heap: dealt(heap, F.least(sketches, F.lit(DEAL)), 1)))
    counts = F.transform(pairs, lambda pair: F.coalesce(*(F.array_size(difference(
        sketch(pair["a"], table, seed), sketch(pair["b"], table, seed), F.lit(TABLES * table), table, seed))
        for seed, table in enumerate(RETRY_TABLES, 2))))
    return F.aggregate(counts, F.lit(0), lambda total, count: total + count)


def count_differences(a: Column, b: Column, sketch_a: Column, sketch_b: Column) -> Column:
    """How many digests are in only one of the sets ``a`` and ``b``, which have the given sketches.

    Where the difference of the sketches has empty cells enough to be told
    apart, its digests are counted. Otherwise, and where this fails, the
    digests are dealt to as many sketches as hold them with ease, then to
    twice as many, until all are told apart.
    """
    def larger(state: Column, _: Column) -> Column:
        return F.when(state["differing"].isNotNull(), state).otherwise(F.struct(
            (state["sketches"] * 2).alias("sketches"), _differing_in(a, b, state["sketches"]).alias("differing")))

    both = F.size(a) + F.size(b)
    empty = F.size(F.filter(F.zip_with(sketch_a, sketch_b, lambda x, y: x.bitwiseXOR(y)), lambda cell: cell == 0))
    first = F.when(empty >= LEAST_EMPTY, F.array_size(difference(sketch_a, sketch_b, both)))
    start = F.struct(F.greatest(F.lit(2), F.ceil(both / EASY_LOAD).cast("int")).alias("sketches"), first.alias("differing"))
    return F.aggregate(F.array_repeat(F.lit(0), RETRIES), start, larger)["differing"]


def likeness(differing: Column, a: Column, b: Column) -> Column:
    """Share of all different paragraphs of two texts that both have, from 0 to 1."""
    both = F.size(a) + F.size(b)
    return (both - differing) / (both + differing)


def as_text(cells: Column) -> Column:
    return F.array_join(F.transform(cells, lambda c: F.lpad(F.hex(c), 16, "0")), "")
