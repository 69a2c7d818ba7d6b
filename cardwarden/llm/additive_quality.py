"""Quality of texts by a generalised additive model with pairwise interactions.

A text is described by a few measures of its form.  Boosting visits one measure
after the other, again and again, and each time adds a small tree on that
measure alone; all trees on a measure add up to one lookup table over its bins.
Then pairs of measures get tables of their own for what single ones can't
explain.  The score of a text is a sum of table entries, so each entry says
what one measure adds to it.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import saved

MEASURES = ("words", "word_length", "distinct_words", "top_word", "repeated_neighbours", "repeated_lines", "words_per_line",
            "capitals", "digits", "symbols", "punctuation", "exclamations", "brackets", "compressed")
TRAINING_ROWS = 100_000
THRESHOLD = 0.3
BINS = 64
PAIR_BINS = 8
PAIRS = 6
ROUNDS = 150
RATE = 0.1
LEAST_ROWS = 5
SHRINKAGE = 1.0


def _bytes_in(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode("ascii")))


LETTERS = "abcdefghijklmnopqrstuvwxyz"
CLASSES = np.array([_bytes_in(c) for c in (LETTERS.upper(), LETTERS, "0123456789", "#*$%&|<>@^~_=+\\/", ".,;:'\"-", "!?", "()[]{}")], float).T


def measures(text: str | None) -> list[float]:
    """The measures of a whole text; all zero when it has no words."""
    data = (text or "").encode()
    words = data.split()
    if not words:
        return [0.0] * len(MEASURES)
    n, counts = len(words), Counter(words)
    lines = [line for line in data.split(b"\n") if line.strip()]
    capitals, small, digits, symbols, stops, exclamations, brackets = np.bincount(np.frombuffer(data, np.uint8), minlength=256) @ CLASSES
    return [
        np.log(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n, sum(map(bytes.__eq__, words, words[1:])) / n,
        1 - len(set(lines)) / len(lines), n / len(lines), capitals / max(1.0, capitals + small), digits / len(data), symbols / n, stops / n,
        exclamations / n, brackets / n, len(zlib.compress(data, 1)) / len(data),
    ]


def _leaf(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient / (weight + SHRINKAGE)


def _gain(gradient: np.ndarray, weight: np.ndarray) -> np.ndarray:
    return gradient * gradient / (weight + SHRINKAGE)


def _tree(gradient: np.ndarray, weight: np.ndarray, rows: np.ndarray, depth: int = 2) -> np.ndarray:
    """A shallow regression tree over the ordered bins of one measure: its value in every bin."""
    g, h, n = gradient.sum(), weight.sum(), rows.sum()
    if depth and len(rows) > 1:
        left_g, left_h, left_n = np.cumsum(gradient)[:-1], np.cumsum(weight)[:-1], np.cumsum(rows)[:-1]
        gain = _gain(left_g, left_h) + _gain(g - left_g, h - left_h) - _gain(g, h)
        gain[(left_n < LEAST_ROWS) | (n - left_n < LEAST_ROWS)] = 0
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > 1e-9:
            return np.concatenate([_tree(gradient[part], weight[part], rows[part], depth - 1) for part in (slice(cut), slice(cut, None))])
    return np.full(len(rows), _leaf(g, h))


def _quadrants(gradient: np.ndarray, weight: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree with one cut on each of two measures: its gain and its value in every pair of bins."""

    def corners(table: np.ndarray) -> np.ndarray:
        """Sums of the four parts for every pair of cuts."""
        low = table.cumsum(0).cumsum(1)
        a, b, c = low[:-1, :-1], low[:-1, -1:] - low[:-1, :-1], low[-1:, :-1] - low[:-1, :-1]
        return np.stack([a, b, c, low[-1, -1] - a - b - c])

    g, h = corners(gradient), corners(weight)
    gain = _gain(g, h).sum(0) - _gain(gradient.sum(), weight.sum())
    i, j = np.unravel_index(gain.argmax(), gain.shape)
    values, out = _leaf(g[:, i, j], h[:, i, j]), np.empty(gradient.shape)
    out[:i + 1, :j + 1], out[:i + 1, j + 1:], out[i + 1:, :j + 1], out[i + 1:, j + 1:] = values
    return float(gain[i, j]), out


@dataclass
class AdditiveModel:
    """Bin edges and lookup tables of single measures and of pairs of them."""

    base: float
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pair_edges: list[np.ndarray] = field(default_factory=list)
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Scores of rows of measures: table entries are looked up and added column by column."""
        total = np.full(len(x), self.base)
        for column, edges, table in zip(x.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, "right")]
        coarse = [np.searchsorted(edges, column, "right") for column, edges in zip(x.T, self.pair_edges)]
        for (i, j), table in self.pairs.items():
            total += table[coarse[i], coarse[j]]
        return 1 / (1 + np.exp(-np.clip(total, -50, 50)))


def _quantiles(x: np.ndarray, bins: int) -> list[np.ndarray]:
    return [np.unique(np.quantile(column, np.arange(1, bins) / bins)) for column in x.T]


def fit(x: np.ndarray, label: np.ndarray) -> AdditiveModel:
    """Boost the tables of single measures in turn, then those of the pairs that explain most of the rest.

    Without rows of both labels every text gets the same score.
    """
    share = (label.sum() + 1) / (len(label) + 2)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if not 0 < label.sum() < len(label):
        return model
    model.edges, model.pair_edges = _quantiles(x, BINS), _quantiles(x, PAIR_BINS)
    binned = [np.searchsorted(e, c, "right") for c, e in zip(x.T, model.edges)]
    sizes = [np.bincount(b, minlength=len(e) + 1) for b, e in zip(binned, model.edges)]
    model.tables = [np.zeros(len(n)) for n in sizes]
    total = np.full(len(label), model.base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return label - p, p * (1 - p)

    for _ in range(ROUNDS):
        for b, n, table in zip(binned, sizes, model.tables):
            gradient, weight = (np.bincount(b, s, len(n)) for s in slopes())
            step = RATE * _tree(gradient, weight, n)
            table += step
            total += step[b]
    coarse = [np.searchsorted(e, c, "right") for c, e in zip(x.T, model.pair_edges)]
    cells = {(i, j): (coarse[i] * (len(model.pair_edges[j]) + 1) + coarse[j], (len(model.pair_edges[i]) + 1, len(model.pair_edges[j]) + 1))
             for i, j in combinations(range(x.shape[1]), 2) if len(model.pair_edges[i]) and len(model.pair_edges[j])}

    def best(pair: tuple[int, int]) -> tuple[float, np.ndarray]:
        cell, shape = cells[pair]
        return _quadrants(*(np.bincount(cell, s, shape[0] * shape[1]).reshape(shape) for s in slopes()))

    chosen = sorted(cells, key=lambda pair: -best(pair)[0])[:PAIRS]
    model.pairs = {pair: np.zeros(cells[pair][1]) for pair in chosen}
    for _ in range(ROUNDS):
        for pair in chosen:
            step = RATE * best(pair)[1]
            model.pairs[pair] += step
            total += step.ravel()[cells[pair][0]]
    return model


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> AdditiveModel:
    """Learn from labelled documents (labels: doc_id, quality 0 or 1).

    Only measures leave the tasks, a hundred bytes for each text.  A table with
    more than ``training_rows`` usable labels is sampled by a hash of the id
    down to about that many.  Of several labels of one document any one counts.
    """
    usable = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality").dropDuplicates(["doc_id"])
    share = min(1.0, training_rows / max(1, usable.count()))
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([measures(t.as_py()) for t in batch.column(1)], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2).cast(pa.int32()), found], ["doc_id", "quality", "x"])

    # The sample's bound is also the broadcast's: a dozen bytes for each training row. So no text is shuffled.
    rows = docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select(F.col("doc_id").cast("long"), "text", "quality")
    seen = saved(rows.mapInArrow(run, "doc_id long, quality int, x array<double>"), "quality-measures").toPandas()
    seen = seen.assign(x=seen["x"].map(tuple)).sort_values(["doc_id", "x"])
    x = np.array(seen["x"].tolist(), float).reshape(len(seen), len(MEASURES))
    return fit(x, seen["quality"].to_numpy(float))


def score(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely good) of every whole text.

    Texts that are null, empty or blank count as having no words, with all
    measures zero.  Repeated rows get a score each.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array([measures(t.as_py()) for t in batch.column(1)], float).reshape(-1, len(MEASURES))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(model.probability(x))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
