"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are whole words, or short character sequences in scripts that put no
spaces between words.  Their weights are log-odds between toxic and clean
labelled documents under a Dirichlet prior.  One linear scan finds all maximal
segments of positive weight in a text; extreme-value statistics of the best
segments by chance turn their scores into one calibrated document score.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import saved

PRIOR = 10.0
MIN_COUNT = 3
MIN_WEIGHT = 1.0
TRAINING_ROWS = 100_000
THRESHOLD = 0.7
# Vowel signs and accents that are characters of their own belong to the word around them.
MARKS = "".join(c for c in map(chr, range(0x300, 0x1F000)) if unicodedata.category(c)[0] == "M")
WORD = re.compile(rf"[^\W\d_]+(?:[{MARKS}]+[^\W\d_]*)*")
# Scripts without spaces between words: Han and kana, where a word has about two
# characters, and the alphabets of Southeast Asia, where it has about four.
HAN = "\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
THAI = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\ua9e0-\ua9ff\uaa60-\uaadf"
UNSPACED = re.compile(f"[{HAN}{THAI}]")
PARTS = re.compile(f"([{HAN}]+)|([{THAI}]+)|[^{HAN}{THAI}]+")


def tokens(text: str) -> list[str]:
    """Whole lower-case words; in scripts without spaces, all overlapping sequences of 2 or 4 characters."""
    words = WORD.findall(text.lower())
    if text.isascii() or not UNSPACED.search(text):
        return words
    found = []
    for part in (p for w in words for p in PARTS.finditer(w)):
        run, n = part[0], 2 if part[1] else 4 if part[2] else len(part[0])
        found += [run[i:i + n] for i in range(max(1, len(run) - n + 1))]
    return found


def segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments (first token, last token, score) in linear time.

    ``hits`` are the tokens of positive weight in order, as (position,
    weight); every other token weighs ``-gap``.  Each candidate keeps the
    running sum before and after it and a link to the nearest earlier candidate
    that began lower; it joins that one if that one also ended lower.
    """
    found: list[tuple[int, int, float, float, int]] = []
    after, at = 0.0, 0
    for last, weight in hits:
        first, before = last, after - gap * (last - at)
        after, at = before + weight, last + 1
        earlier = len(found) - 1
        while True:
            while earlier >= 0 and found[earlier][2] >= before:
                earlier = found[earlier][4]
            if earlier < 0 or found[earlier][3] >= after:
                found.append((first, last, before, after, earlier))
                break
            first, _, before, _, link = found[earlier]
            del found[earlier:]
            earlier = link
    return [(first, last, high - low) for first, last, low, high, _ in found]


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of toxic tokens, the weight of any other token, and the calibration."""

    weights: dict[str, float]
    gap: float
    decay: float = 1.0
    scale: float = 1.0
    slope: float = 1.0
    intercept: float = 0.0

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of tokens and the maximal segments of a text."""
        parts = tokens(text)
        return len(parts), segments([(i, w) for i, t in enumerate(parts) if (w := self.weights.get(t))], self.gap)

    def evidence(self, n: int, scores: list[float]) -> float:
        """Sum over significant segments of -log(expected number of such segments by chance in n tokens)."""
        chance = np.log(self.scale * max(n, 1))
        return float(sum(max(0.0, self.decay * s - chance) for s in scores))

    def probability(self, evidence: float) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * evidence + self.intercept, -50, 50))))


def token_counts(rows: DataFrame) -> DataFrame:
    """Per token: occurrences in clean and in toxic rows (text, toxic), and the number of such rows that have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, texts = (Counter(), Counter()), (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column(0), batch.column(1), strict=True):
                found = Counter(tokens(text.as_py() or ""))
                counts[toxic.as_py()].update(found)
                texts[toxic.as_py()].update(found.keys())
        seen = list(counts[0] | counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.string()), *(pa.array([c[t] for t in seen], pa.int64()) for c in counts + texts)],
                                         ["token", "clean", "toxic", "clean_texts", "toxic_texts"])

    return rows.select("text", "toxic").mapInArrow(run, "token string, clean long, toxic long, clean_texts long, toxic_texts long").groupBy("token").agg(
        *(F.sum(c).alias(c) for c in ("clean", "toxic", "clean_texts", "toxic_texts")))


def token_weights(counts: DataFrame, toxic_share: float) -> ToxicityModel:
    """Log-odds of each token with a Dirichlet prior in proportion to its overall frequency.

    Only tokens that speak for toxicity are kept, and counted in at least
    MIN_COUNT toxic places; the others share one small negative weight.  Most
    words are rare, and some rare ones meet only toxic texts by accident.  So a
    token must also lie in toxic texts more often than ``toxic_share``, the
    share of toxic texts, lets expect of any one token in the whole vocabulary
    (Chernoff's bound).
    """
    clean, toxic, vocabulary = (float(x or 0) for x in counts.agg(F.sum("clean"), F.sum("toxic"), F.count("token")).first())
    if not clean or not toxic:
        return ToxicityModel({}, 1.0)
    prior = PRIOR * (F.col("clean") + F.col("toxic")) / (clean + toxic)

    def log_odds(column: str, total: float):
        return F.log((F.col(column) + prior) / (total + PRIOR - F.col(column) - prior))

    def surprise(column: str, share: float):
        n = F.col(column)
        return F.when(n > 0, n * F.log(n / (F.col("clean_texts") + F.col("toxic_texts")) / share)).otherwise(0.0)

    weighed = counts.withColumn("weight", log_odds("toxic", toxic) - log_odds("clean", clean))
    by_chance = (F.col("toxic_texts") <= toxic_share * (F.col("clean_texts") + F.col("toxic_texts"))) | (
        surprise("toxic_texts", toxic_share) + surprise("clean_texts", 1 - toxic_share) < float(np.log(vocabulary)))
    chosen = weighed.where((F.col("weight") >= MIN_WEIGHT) & (F.col("toxic") >= MIN_COUNT) & ~by_chance).select("token", "weight", "toxic", "clean").collect()
    share = [sum(r[c] for r in chosen) / n for c, n in (("toxic", toxic), ("clean", clean))]
    return ToxicityModel({r["token"]: r["weight"] for r in chosen}, max(0.05, float(np.log((1 - share[1]) / (1 - min(share[0], 0.9))))))


def calibrate(model: ToxicityModel, rows: DataFrame) -> ToxicityModel:
    """Fit the chance distribution of the best segment on clean rows, and the final score on all.

    The best score by chance in n tokens follows exp(-scale n exp(-decay s)).
    The final logistic fit uses softened targets, so that it is finite when
    the classes separate fully.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [model.passages(t.as_py() or "") for t in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).cast(pa.int32()), pa.array([n for n, _ in found], pa.int64()),
                 pa.array([[s for *_, s in f] for _, f in found], pa.list_(pa.float64()))], ["toxic", "n", "scores"])

    seen = rows.select("text", "toxic").mapInArrow(run, "toxic int, n long, scores array<double>").collect()
    label = np.array([r["toxic"] for r in seen], float)
    if not len(label) or label.min() == label.max():
        return model
    best = np.array([max(r["scores"], default=0.0) for r in seen if not r["toxic"]])
    size = np.array([max(r["n"], 1) for r in seen if not r["toxic"]], float)
    # Method of moments for the decay, then the most likely scale.
    decay = min(1.0, np.pi / (np.sqrt(6) * max(best.std(), 1e-6)))
    model = ToxicityModel(model.weights, model.gap, decay, len(best) / float(np.sum(size * np.exp(-decay * best))))
    x = np.array([model.evidence(r["n"], r["scores"]) for r in seen])
    target = np.where(label == 1, (label.sum() + 1) / (label.sum() + 2), 1 / (len(label) - label.sum() + 2))
    design, beta = np.stack([x, np.ones_like(x)], 1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -50, 50)))
        curve = (design * (p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        beta += np.clip(np.linalg.solve(curve, design.T @ (target - p) - 1e-3 * beta), -2, 2)
    return ToxicityModel(model.weights, model.gap, model.decay, model.scale, *map(float, beta))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Learn from labelled documents (labels: doc_id, toxic 0 or 1).

    A table with more than ``training_rows`` usable labels is sampled by a hash
    of the id down to about that many, which bounds the model and the figures
    that calibration brings to one place.
    """
    usable = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").dropDuplicates(["doc_id"])
    share = min(1.0, training_rows / max(1, usable.count()))
    usable = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000)
    # The sample's bound is also the broadcast's: a dozen bytes for each training row. So no text is shuffled.
    rows = saved(docs.select("doc_id", "text").join(F.broadcast(usable), "doc_id").select("text", "toxic"), "toxicity-training")
    toxic_share = rows.agg(F.avg("toxic")).first()[0] or 0.0
    return calibrate(token_weights(saved(token_counts(rows), "token-counts"), toxic_share), rows)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id, score (0 to 1, higher: more likely toxic) and passages of every whole text.

    Passages are the significant segments, as first and last token and score.
    Null and empty texts have no passage and get the lowest score.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("score", pa.float64())]))
        for batch in batches:
            scores, passages = [], []
            for text in batch.column(1):
                n, found = model.passages(text.as_py() or "")
                scores.append(model.probability(model.evidence(n, [s for *_, s in found])))
                passages.append([dict(first=a, last=b, score=s) for a, b, s in found if model.evidence(n, [s]) > 0])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64()), pa.array(passages, kind)],
                                             ["doc_id", "score", "passages"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, score double, passages array<struct<first: long, last: long, score: double>>")
