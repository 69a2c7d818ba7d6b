"""Quality by an additive model, periodic runs and spelling variants."""

import collections
import random

import numpy as np
from pyspark.sql import functions as F

from cardwarden.llm import additive_quality, periodic_runs, queries, spelling
from tests.llm.corpus import DOCUMENTS, documents, odd_texts, sentence


def plain_runs(words):
    """Every maximal run, period by period."""
    found, n = set(), len(words)
    for q in range(1, n // 4 + 1):
        at = 0
        while at + q < n:
            end = at
            while end + q < n and words[end] == words[end + q]:
                end += 1
            length = end - at + q
            run = words[at:at + length]
            if length >= max(6, 4 * q) and not any(run[p:] == run[:-p] for p in range(1, q)):
                found.add((at, length, q))
            at = max(end, at + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def repetitive_text(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = rng.choices("abc", k=rng.randint(1, 12))
        words += rng.choices("ab", k=rng.randint(0, 20)) + (unit * 7)[:rng.randint(1, 6 * len(unit))]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(4)
    texts = [" ".join(repetitive_text(rng)) for _ in range(300)] + odd_texts(rng) + ["a b " * 40_000, "same text again " * 9, "same text again " * 9]
    rows = [(i, t, "en", None, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, DOCUMENTS + ", runs string")
    got = {r["doc_id"]: r for r in periodic_runs.periodic_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        runs = plain_runs(words) if len(words) < 3000 else [(0, 80_000, 2)] if text.startswith("a b") else None
        if runs is not None:
            assert [tuple(r) for r in got[i]["runs"]] == runs
            assert got[i]["collapsed"] == plain_collapse(words, runs) and got[i]["n_words"] == len(words)
    assert periodic_runs.periodic_runs(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_long_periods_are_found_across_a_transform():
    rng = np.random.default_rng(1)
    unit = rng.integers(1, 9, 5000)
    codes = np.concatenate([rng.integers(1, 9, 700), np.tile(unit, 5)[:20_123], [10]])
    longest = max(periodic_runs.find_runs(codes, np.array([0])), key=lambda r: r[1])
    assert longest[2] == 5000 and longest[0] <= 700 and sum(longest[:2]) == len(codes) - 1


def plain_variants(counts):
    """form, root and number of near words by comparing patterns with one open letter."""
    near = collections.defaultdict(set)
    replaced = collections.defaultdict(list)
    for w in counts:
        for i in range(len(w)):
            shorter = w[:i] + w[i + 1:]
            if shorter in counts:
                near[w].add(shorter)
                near[shorter].add(w)
            replaced[w[:i], w[i + 1:]].append(w)
    for group in replaced.values():
        for w in group:
            near[w].update(v for v in group if v != w)
    forms = {}
    for w in counts:
        if near[w]:
            best = min(near[w], key=lambda v: (-counts[v], v))
            if counts[best] >= 2 * counts[w]:
                forms[w] = best

    def root(w):
        return root(forms[w]) if w in forms else w

    return {w: (n, len(near[w]), forms.get(w), counts.get(forms.get(w)), root(w)) for w, n in counts.items()}


def variants_of(spark, texts):
    docs = spark.createDataFrame([(i, t, "en", None, 0, "x") for i, t in enumerate(texts)], DOCUMENTS + ", word string")
    return {r["word"]: (r["n"], r["n_near"], r["form"], r["form_n"], r["root"]) for r in spelling.spelling_variants(docs).collect()}


def test_variants_equal_a_plain_comparison(spark, monkeypatch):
    rng = random.Random(6)
    words = ["".join(rng.choices("abé", k=rng.randint(5, 8))) for _ in range(900)]
    bag = [w for w in words for _ in range(int(rng.paretovariate(0.7)) % 400 + 2)] + ["letter"] * 9 + ["Leter"] * 4 + ["leters"] * 3 + ["ab"] * 9
    rng.shuffle(bag)
    texts = [" ".join(bag[i:i + 50]) for i in range(0, len(bag), 50)] + [None, "", "日本語", "q" * 3000, "q" * 3000, "q" * 2999 + " " + "q" * 3000]
    counts = {w: n for w, n in collections.Counter(w.lower() for t in texts if t for w in t.split()).items() if n >= 3 and len(w) >= 5}
    want = plain_variants(counts)
    assert want["leter"][4] == "letter" and len(want) > 500
    assert variants_of(spark, texts) == want
    monkeypatch.setattr(spelling, "FILTER_WORDS", 200)
    assert variants_of(spark, texts) == want
    assert variants_of(spark, [None, ""]) == {}


def labelled(spark, n):
    """Made-up texts: good ones are sentences, bad ones shout, stutter or consist of symbols."""
    rng = random.Random(8)
    rows, labels = [], []
    for i in range(n):
        good, text = i % 4 != 0, sentence(rng, rng.randint(8, 200))
        if not good:
            text = rng.choice([text.upper() + "!!", " ".join([text.split()[0]] * 80), text.replace(" ", " ### ")])
        rows.append((i, text, "en", None, 0))
        labels.append((i, int(good), "x"))
    return spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "doc_id long, quality int, text string")


def test_model_tells_held_out_texts_apart(spark):
    docs, labels = labelled(spark, 800)
    model = additive_quality.train(docs, labels.where("doc_id % 5 > 0"))
    got = additive_quality.score(docs.where("doc_id % 5 = 0"), model).join(labels, "doc_id").collect()
    right = sum((r["score"] >= additive_quality.THRESHOLD) == bool(r["quality"]) for r in got)
    assert len(got) == 160 and right >= 155


def test_pairs_learn_what_single_measures_cannot():
    rng = np.random.default_rng(3)
    x = rng.random((4000, 3))
    label = ((x[:, 0] > 0.5) ^ (x[:, 2] > 0.5)).astype(float)
    model = additive_quality.fit(x, label)
    assert ((model.probability(x) > 0.5) == label).mean() > 0.95
    assert (0, 2) in model.pairs


def test_quality_of_odd_texts_and_tables(spark):
    docs, labels = labelled(spark, 200)
    odd = spark.createDataFrame(documents(2) + documents(2)[:9], DOCUMENTS)
    model = additive_quality.train(docs, labels.unionByName(labels).unionByName(spark.createDataFrame([(None, 1, ""), (3, None, "")], labels.schema)))
    scores = additive_quality.score(odd.withColumn("score", F.lit("x")), model).collect()
    assert len(scores) == len(documents(2)) + 9 and all(0 <= r["score"] <= 1 for r in scores)
    untaught = additive_quality.train(docs, labels.limit(0))
    assert {r["score"] for r in additive_quality.score(docs, untaught).collect()} == {0.5}


def test_quality_job_holds_out_a_fifth(spark, tmp_path):
    docs, labels = labelled(spark, 300)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.drop("text").write.parquet(f"{tmp_path}/labels.parquet")
    got = queries.quality_scores(spark, str(tmp_path)).collect()
    assert len(got) == 300 and 30 < sum(r["held_out"] for r in got) < 90
    assert all(r["predicted"] == (r["score"] >= 0.3) for r in got)
