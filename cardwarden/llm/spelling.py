"""Spelling variants: words one letter apart, grouped under their commonest form.

A word's neighbours are found by generating its edits: every letter left out,
every letter replaced by each other one.  Nearly all edits are no words, so
blocked Bloom filters of the vocabulary, one for each word length, are asked
first.  Only edits that pass travel to an exact join with the vocabulary,
which removes the filters' false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import saved

# Latin letters of one byte in Latin-1; A to Z are lower-cased, others are left as they are.
LETTER_RUN = "[A-Za-z\\u00C0-\\u00FF]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ALPHABET = np.array([*SMALL.encode(), *range(0xC0, 0x100)], np.uint8)
MIN_LENGTH = 5
MIN_COUNT = 3
DOMINANCE = 2
# One set of filters holds about this many words, in three bytes each; a larger
# vocabulary is asked part by part.
FILTER_WORDS = 8_000_000
PROBED_LETTERS = 1 << 16


def vocabulary(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Words of Latin letters with their number of occurrences ``n`` in all whole texts; null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", CAPITALS, SMALL), F.lit(LETTER_RUN), F.lit(0))
    long_ones = F.filter(runs, lambda word: F.char_length(word) >= min_length)
    return docs.select(F.explode(long_ones).alias("word")).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def _keys(place: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
    """A pseudo-random number for a letter at a place; a word's hash is the exclusive or of its letters' numbers."""
    x = (np.asarray(place, np.uint64) * np.uint64(256) + letter + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class LengthFilter:
    """A blocked Bloom filter of words of one length: three bits in each of two 64-bit blocks."""

    def __init__(self, blocks: np.ndarray):
        self.blocks = blocks

    @staticmethod
    def places(hashes: np.ndarray, blocks: int, second: bool) -> tuple[np.ndarray, np.ndarray]:
        """Block number and bits of each hash in its first or second block."""
        if second:
            hashes = hashes * np.uint64(0x9E3779B97F4A7C15)
            hashes ^= hashes >> np.uint64(32)
        bits = np.uint64(1) << (hashes & np.uint64(63))
        for shift in (6, 12):
            bits |= np.uint64(1) << (hashes >> np.uint64(shift) & np.uint64(63))
        return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64), bits

    def has(self, hashes: np.ndarray) -> np.ndarray:
        """Positions of hashes that may be words."""
        at = np.arange(len(hashes))
        for second in (False, True):
            block, bits = self.places(hashes[at], len(self.blocks), second)
            at = at[self.blocks[block] & bits == bits]
        return at


def _letters(words: list[str], length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), np.uint8).reshape(-1, length)


def _by_length(words: list[str]) -> dict[int, list[str]]:
    groups: dict[int, list[str]] = {}
    for word in words:
        groups.setdefault(len(word), []).append(word)
    return groups


def length_filters(words: DataFrame) -> dict[int, LengthFilter]:
    """Filters of a table of at most FILTER_WORDS words, three bytes a word.

    Tasks bring 64-bit blocks with bits set, added up by block number, so the
    driver receives the filters and no words.
    """
    sizes = {r["length"]: max(1, -(-3 * r["n"] // 8)) for r in words.groupBy(F.char_length("word").alias("length")).agg(
        F.count("*").alias("n")).collect()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, group in _by_length(batch.column(0).to_pylist()).items():
                hashes = np.bitwise_xor.reduce(_keys(np.arange(length), _letters(group, length)), axis=1)
                for second in (False, True):
                    block, bits = LengthFilter.places(hashes, sizes[length], second)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(block), length, np.int32)), pa.array(block), pa.array(bits.view(np.int64))],
                                                     ["length", "block", "bits"])

    filled = words.select("word").mapInArrow(run, "length int, block long, bits long").groupBy("length", "block").agg(F.bit_or("bits").alias("bits"))
    blocks = {length: np.zeros(size, np.uint64) for length, size in sizes.items()}
    got = filled.toArrow()
    lengths, at, bits = (got.column(i).to_numpy() for i in range(3))
    for length in blocks:
        mine = lengths == length
        blocks[length][at[mine]] = bits[mine].view(np.uint64)
    return {length: LengthFilter(b) for length, b in blocks.items()}


def _edits(letters: np.ndarray, filters: dict[int, LengthFilter]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Edits that may be words, as (row of the word, letters of the edit).

    A pair of equally long words differs in one letter; the word with the
    smaller one generates it.  Of other pairs the longer word does.
    """
    length = letters.shape[1]
    own = _keys(np.arange(length), letters)
    whole = np.bitwise_xor.reduce(own, axis=1)
    if same := filters.get(length):
        for place in range(length):
            hashes = (whole ^ own[:, place])[:, None] ^ _keys(place, ALPHABET)
            larger = np.flatnonzero(letters[:, place, None] < ALPHABET)
            row, letter = np.divmod(larger[same.has(hashes.ravel()[larger])], len(ALPHABET))
            edit = letters[row]
            edit[:, place] = ALPHABET[letter]
            yield row, edit
    if shorter := filters.get(length - 1):
        # Hashes of what stands before each place, and of what follows it moved one place ahead.
        before = np.bitwise_xor.accumulate(own, axis=1) ^ own
        moved = _keys(np.arange(length - 1), letters[:, 1:])
        after = np.zeros_like(own)
        after[:, :-1] = np.bitwise_xor.accumulate(moved[:, ::-1], axis=1)[:, ::-1]
        # Leaving out either of two equal neighbours gives the same word.
        first = np.ones(letters.shape, bool)
        first[:, 1:] = letters[:, 1:] != letters[:, :-1]
        open_ = np.flatnonzero(first)
        row, place = np.divmod(open_[shorter.has((before ^ after).ravel()[open_])], length)
        at = np.arange(length - 1)
        yield row, letters[row[:, None], at + (at >= place[:, None])]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs (word, n, near, near_n) of words that one inserted, left out or replaced letter tells apart, both ways.

    ``words`` are unique, non-empty, made of small Latin letters, with a count ``n``.
    """
    passes = max(1, -(-words.count() // FILTER_WORDS))
    pairs = None
    for number in range(passes):
        part = words if passes == 1 else words.where(F.pmod(F.xxhash64("word"), F.lit(passes)) == number)
        shared = words.sparkSession.sparkContext.broadcast(length_filters(part))

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                counts = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True))
                for length, group in _by_length(list(counts)).items():
                    step = max(1, PROBED_LETTERS // length)
                    for at in range(0, len(group), step):
                        some = group[at:at + step]
                        for row, edit in _edits(_letters(some, length), shared.value):
                            text, size = edit.tobytes().decode("latin-1"), edit.shape[1]
                            source = [some[i] for i in row.tolist()]
                            yield pa.RecordBatch.from_arrays(
                                [pa.array(source, pa.string()), pa.array([counts[w] for w in source], pa.int64()),
                                 pa.array([text[i:i + size] for i in range(0, len(text), size)], pa.string())], ["word", "n", "near"])

        found = words.select("word", F.col("n").cast("long")).mapInArrow(run, "word string, n long, near string").join(
            part.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
        pairs = found if pairs is None else pairs.unionByName(found)
    pairs = pairs.select("word", "n", "near", "near_n")
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where following the forms (word, form) ends.

    Counts at least double from a word to its form, so chains are short; each
    round doubles the distance covered.
    """
    ahead = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = saved(ahead, "word-roots")
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        if ahead.join(further, "root", "left_semi").isEmpty():
            return ahead
        ahead = ahead.join(further, "root", "left").select("word", F.coalesce("_next", "root").alias("root"))


def spelling_variants(docs: DataFrame, min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """Every word of the corpus with its commoner form, if any: word, n, n_near, form, form_n, root.

    The form is the near word with the largest count, the first in code-point
    order among equals, if it is at least twice as frequent.  ``root`` is the
    last word that following the forms leads to, the word itself without a
    form.  Repeated rows count as often as they occur; further columns of the
    documents are ignored.
    """
    words = saved(vocabulary(docs, min_length, min_count), "vocabulary")
    best = F.min_by(F.struct("near", "near_n"), F.struct(-F.col("near_n"), "near"))
    near = saved(near_words(words).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best")), "near-words").select(
        "word", "n_near", F.when(F.col("best.near_n") >= DOMINANCE * F.col("n"), F.col("best")).alias("best"))
    formed = near.select("word", "n_near", F.col("best.near").alias("form"), F.col("best.near_n").alias("form_n"))
    last = roots(formed.where("form is not null").select("word", "form"))
    return words.join(formed, "word", "left").join(last, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form", F.col("form_n").cast("long"), F.coalesce("root", "word").alias("root"))
