"""Stretches of text that repeat with a period, found by block convolution.

Generated and scraped texts often get stuck: the same words over and over.  A
run is a stretch of words with smallest period q that is at least four periods
long and that no neighbouring word extends.

Periods are searched scale by scale, from B to 2B - 1 at a time.  Every second
block of B words is compared with the words after it: the sum of squared
differences at every distance comes from one convolution, computed exactly
with a number-theoretic transform, and is zero where the block occurs again.
A run of four periods always holds such a block and its next occurrence, so
each zero seeds an extension that gives the whole run, or too short a one.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The prime 7 * 2**26 + 1 and a generator of its residues: transforms of up to 2**26 numbers.
PRIME, GENERATOR = 469_762_049, 3
PERIODS = 4
SHORTEST = 6
# Texts are searched together up to this many words, and transformed this many numbers at a time.
GROUP_WORDS = 1 << 19
TRANSFORMED = 1 << 16

RUNS = "doc_id long, n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


@cache
def _twiddles(half: int, inverse: bool) -> np.ndarray:
    root = pow(GENERATOR, (PRIME - 1) // (2 * half), PRIME)
    if inverse:
        root = pow(root, -1, PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * pow(root, len(powers), PRIME) % PRIME])
    return powers


def _forward(columns: np.ndarray) -> np.ndarray:
    """Transform every column; results are in bit-reversed order."""
    size, many = columns.shape
    width, stage = size, 0
    while width > 1:
        half = width // 2
        pairs = columns.reshape(-1, width, many)
        low, high = pairs[:, :half], pairs[:, half:]
        total = low + high
        # Sums double with every stage; products stay below 2**63 for four of them.
        pairs[:, half:] = (low - high) * _twiddles(half, False)[:, None] % PRIME
        pairs[:, :half] = total % PRIME if stage % 4 == 3 else total
        width, stage = half, stage + 1
    return columns % PRIME


def _backward(columns: np.ndarray) -> np.ndarray:
    """The inverse of ``_forward``, times the number of rows."""
    size, many = columns.shape
    half, stage = 1, 0
    while half < size:
        pairs = columns.reshape(-1, 2 * half, many)
        low, high = pairs[:, :half], pairs[:, half:] * _twiddles(half, True)[:, None] % PRIME
        total, rest = low + high, low - high
        pairs[:, :half], pairs[:, half:] = (total % PRIME, rest % PRIME) if stage % 4 == 3 else (total, rest)
        half, stage = 2 * half, stage + 1
    return columns % PRIME


def distances(codes: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` codes occur again ``size`` to ``2 * size - 1`` places on: (start, distance).

    A sum of squared differences that is not zero but a multiple of the prime
    gives a pair too many, which the extension then rejects.
    """
    found = []
    step = max(1, TRANSFORMED // (2 * size))
    twice = 2 * pow(2 * size, -1, PRIME) % PRIME
    for at in range(0, len(starts), step):
        some = starts[at:at + step]
        own = codes[np.arange(size)[:, None] + some]
        later = codes[np.arange(size, 3 * size)[:, None] + some]
        reversed_ = np.zeros_like(later)
        reversed_[0], reversed_[:size:-1] = own[0], own[1:]
        squares = np.zeros((2 * size + 1, len(some)), np.int64)
        np.cumsum(later * later % PRIME, 0, out=squares[1:])
        sums = squares[size:-1] - squares[:size] + (own * own % PRIME).sum(0)
        common = _backward(_forward(reversed_) * _forward(later) % PRIME)[:size]
        offset, column = np.nonzero((sums - twice * common) % PRIME == 0)
        order = np.argsort(column, kind="stable")
        found.append((some[column[order]], offset[order] + size))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 2


def _equal_length(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading codes of two equally long arrays are equal, compared in growing pieces."""
    at, piece = 0, 16
    while at < len(a):
        differ = a[at:at + piece] != b[at:at + piece]
        if differ.any():
            return at + int(differ.argmax())
        at, piece = at + piece, 2 * piece
    return len(a)


def find_runs(codes: np.ndarray, begins: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) in texts of word codes.

    A text reaches from its place in ``begins`` to just before the next one's,
    and ends with a code that occurs nowhere else.
    """
    runs: list[tuple[int, int, int]] = []
    size, end = 1, len(codes)
    ends = np.append(begins[1:], end) - 1
    while PERIODS * size <= (ends - begins).max():
        starts = np.arange(0, end, 2 * size)
        text = np.searchsorted(begins, starts, "right") - 1
        starts = starts[(ends - begins >= PERIODS * size)[text] & (starts + 2 * size <= ends[text])]
        # How far a run of a smaller period reaches that holds a place. Another period
        # inside such a run would be a multiple of the run's own.
        reach = np.zeros(end + 1, np.int64)
        for start, length, _ in runs:
            reach[start] = max(reach[start], start + length)
        reach = np.maximum.accumulate(reach)
        starts = starts[reach[starts] < starts + 3 * size - 1]
        block, distance = distances(np.concatenate([codes, np.zeros(3 * size, np.int64)]), starts, size)
        open_ = reach[block] < block + size + distance
        done: dict[int, int] = {}
        for i, d in zip(block[open_].tolist(), distance[open_].tolist(), strict=True):
            if i < done.get(d, 0) or i + d >= end:
                continue
            after = i + _equal_length(codes[i:end - d], codes[i + d:end])
            before = i - _equal_length(codes[:i][::-1], codes[d:i + d][::-1])
            done[d] = max(after, i + 1)
            if after - before + d >= max(SHORTEST, PERIODS * d):
                runs.append((before, after - before + d, d))
        size *= 2
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _search(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of every text, all searched together."""
    numbers: defaultdict[bytes, int] = defaultdict(count(1).__next__)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    begins = np.cumsum(lengths + 1) - lengths - 1
    codes = np.empty(int(lengths.sum()) + len(texts), np.int64)
    for words, begin in zip(texts, begins.tolist(), strict=True):
        codes[begin:begin + len(words)] = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    codes[begins + lengths] = np.arange(len(texts)) + len(numbers) + 1
    runs = find_runs(codes, begins)
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    owners = np.searchsorted(begins, [start for start, *_ in runs], "right") - 1
    for (start, length, period), owner in zip(runs, owners.tolist(), strict=True):
        found[owner].append((start - int(begins[owner]), length, period))
    return found


def collapse(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words joined by single spaces, each run cut down to its first period."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """doc_id, number of words, runs by start and period, and the text with each run collapsed.

    Words lie between ASCII white space.  A null, empty or blank text has no
    words, no runs and an empty collapsed text.  Every row is judged by
    itself, so repeated rows give repeated results; further columns are ignored.
    """

    def result(keys: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
        runs = _search(texts)
        kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
        return pa.RecordBatch.from_arrays([
            pa.array(keys, pa.int64()), pa.array(map(len, texts), pa.int64()),
            pa.array([[dict(start=s, length=n, period=q) for s, n, q in found] for found in runs], kind),
            pa.array([collapse(words, found).decode() for words, found in zip(texts, runs, strict=True)], pa.string()),
        ], ["doc_id", "n_words", "runs", "collapsed"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts, held = [], [], 0
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                words = (text.as_py() or b"").split()
                keys.append(key.as_py())
                texts.append(words)
                held += len(words)
                if held >= GROUP_WORDS:
                    yield result(keys, texts)
                    keys, texts, held = [], [], 0
            if keys:
                yield result(keys, texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, RUNS)
