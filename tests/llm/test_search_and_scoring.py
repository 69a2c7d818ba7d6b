"""Vector search, page archives and language-model scores."""

import collections
import gzip
import hashlib
import io
import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cardwarden.llm import archives, blocks, language_model, neighbours
from tests.llm.corpus import DOCUMENTS, documents

VECTORS = "vec_id long, embedding array<float>, label int"


def plain_neighbours(rows, k=5):
    usable = {i: np.array(v, np.float64) for i, v, _ in rows if v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 8}
    ids = np.array(sorted(usable))
    x = np.stack([usable[i] for i in ids])
    norm = np.sqrt((x * x).sum(1))
    out = {}
    for i in ids[ids % 50 == 0]:
        score = (x * usable[i]).sum(1) / (norm * norm[ids == i])
        order = [j for j in np.lexsort((ids, -score)) if ids[j] != i][:k]
        out[int(i)] = [(int(ids[j]), float(score[j])) for j in order]
    return out


def vectors(n):
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 8))
    rows = [(i, [float(np.float32(c)) for c in centres[rng.integers(12)] + rng.normal(size=8) * 0.4], 0) for i in range(n)]
    for i in range(100, min(n, 130)):
        rows[i] = (i, rows[100][1], 1)
    return rows


def test_small_tables_are_searched_in_full(spark):
    rows = [*vectors(95), (100, None, 0), (150, [0.0] * 8, 0), (200, [math.nan] * 8, 0), (201, [1.0] * 7 + [None], 0), (202, [1.0], 0)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect()
    want = plain_neighbours(rows)
    found = collections.defaultdict(list)
    for r in got:
        found[r["query_id"]].append((r["vec_id"], pytest.approx(r["score"], abs=1e-12)))
    assert found == want
    assert neighbours.nearest_neighbours(spark.createDataFrame([], VECTORS), F.lit(True)).count() == 0


def test_recall_and_ties(spark):
    rows = vectors(4000)
    want = plain_neighbours(rows)
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found[100] == [101, 102, 103, 104, 105]
    hits = sum(len({i for i, _ in want[q]} & set(found[q])) for q in want)
    assert hits >= 0.9 * sum(map(len, want.values()))


def test_repeated_rows_take_no_places(spark):
    rows = vectors(200)
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows * 7, VECTORS), F.col("vec_id") % 50 == 0, probed_share=1.0)
    found = collections.defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found == {q: [i for i, _ in near] for q, near in plain_neighbours(rows).items()}


def test_small_blocks_by_cell_find_the_same(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "ROWS_PER_BLOCK", 40)
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 3)
    rows = vectors(900)
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, VECTORS), F.col("vec_id") % 50 == 0, centroids=4, probed_share=1.0)
    found = collections.defaultdict(list)
    for r in got.orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["vec_id"])
    assert found == {q: [i for i, _ in near] for q, near in plain_neighbours(rows).items()}


def test_cells_share_blocks_or_have_several():
    first, parts = neighbours.deal_cells(np.array([3, 4, 9, 25, 0, 1]), 10)
    assert (first.tolist(), parts.tolist()) == ([0, 0, 1, 2, 5, 5], [1, 1, 1, 3, 1, 1])


def test_cells_are_visited_by_summed_distance():
    rng = np.random.default_rng(1)
    a, b, sizes = rng.random(6), rng.random(5), np.ones(30, int)
    assert neighbours.visit_cells(a, b, sizes, 30) == np.argsort((a[:, None] + b).ravel()).tolist()
    assert len(neighbours.visit_cells(a, b, sizes, 7)) == 7


def test_archives_round_trip(spark):
    big = "<p>é</p>" * 200
    pages = [(1, "http://b.com/x y", big), (2, "http://a.com/", big), (3, None, big), (4, "http://b.com/a", None), (5, "http://b.com/a", "small"),
             (6, "http://b.com/a", "small"), (7, "http://b.com/a", "WARC/1.1\r\n\r\n\r\nWARC-Type: response\r\n" * 50), (8, "no url", "")]
    got = archives.archive_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert [r["page_id"] for r in got] == [p for _, p in sorted((archives.url_key((u or "").replace(" ", "%20")), p) for p, u, _ in pages)]
    for r in got:
        payload = (dict((p, h) for p, _, h in pages)[r["page_id"]] or "").encode()
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if r["page_id"] in (1, 2) else ("response", None))
    assert archives.archive_pages(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_archive_records_are_framed_by_their_length(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.b/", "x\r\n\r\ny\n")], "page_id long, url string, html string")
    archives.write_archives(pages, str(tmp_path / "warc"))
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").glob("*.gz"))
    head, _, rest = data.partition(b"\r\n\r\n")
    length = int(dict(line.split(b": ", 1) for line in head.split(b"\r\n")[1:])[b"Content-Length"])
    assert head.startswith(b"WARC/1.1\r\n") and rest[length:] == b"\r\n\r\n" and rest[:length].endswith(b"\r\n\r\nx\r\n\r\ny\n")
    assert next(archives.read_records(io.BytesIO(data)))[2:4] == (1, 7)


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges(runs):
    rng = random.Random(runs)
    lists = [sorted((rng.randrange(50),) for _ in range(rng.randrange(20))) for _ in range(runs)]
    assert list(archives.LoserTree(lists)) == sorted(x for run in lists for x in run)


def plain_scores(rows, order):
    """N-gram counts of the whole corpus in one place."""
    texts = {r[0]: [w.decode("utf-8", "replace") for w in (r[1] or "").encode().lower().split()] + [None] for r in rows}
    learned = [t for i, t in texts.items() if i % 7 != 2]
    words = collections.Counter(w for t in learned for w in t)
    grams = collections.Counter(g for t in learned for n in range(2, order + 1) for g in zip(*[[None, *t][k:] for k in range(n)], strict=False))
    n, v = words.total(), len(words)

    def chance(before, w):
        if not before:
            return (words[w] - 0.5) / n if words[w] else 0.5 * v / n
        seen = words[before[0]] if len(before) == 1 else grams[before]
        return (grams[*before, w] + 20 * chance(before[1:], w)) / (seen + 20)

    def score(t):
        return sum(math.log10(chance(tuple([None, *t][max(0, i + 2 - order):i + 1]), w)) for i, w in enumerate(t))

    return {i: (len(t), sum(words[w] > 0 for w in t), n, sum(math.log10((words[w] + 1) / (n + v + 1)) for w in t), score(t)) for i, t in texts.items()}


@pytest.mark.parametrize(("block_bytes", "order", "direct"), [(8 << 20, 2, 256), (10_000, 3, 256), (10_000, 3, 4), (50_000, 5, 1)])
def test_scores_equal_a_model_in_one_place(spark, monkeypatch, block_bytes, order, direct):
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", direct)
    rows = documents(6)
    docs = spark.createDataFrame(rows, DOCUMENTS).withColumn("held_out", F.col("doc_id") % 7 == 2)
    got = language_model.score_texts(docs, block_bytes, order).collect()
    want = plain_scores(rows, order)
    assert len(got) == len(rows)
    for r in got:
        assert (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"], r["score"]) == pytest.approx(want[r["doc_id"]], rel=1e-9)
    held = [r for r in got if r["held_out"]]
    assert sum(r["score"] for r in held) > sum(r["base_score"] for r in held)


def test_slices_score_like_the_whole_block():
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abcdefg", k=rng.randrange(40))).encode() for _ in range(30)]
    grams = language_model.count_grams(pd.DataFrame({"text": texts, "held_out": [False] * 30}), 3)
    whole = language_model.BackoffAutomaton(grams, 8, 500)
    parts = list(grams.slices(50))
    got = np.concatenate([language_model.BackoffAutomaton(p, 8, 500).score(p.texts) for p in parts])
    assert len(parts) > 5 and got == pytest.approx(whole.score(grams.texts))


@pytest.mark.parametrize("order", [2, 3, 5])
def test_long_texts_read_in_stretches(monkeypatch, order):
    rng = random.Random(order)
    texts = [" ".join(rng.choices("abcdefghij", k=n)).encode() for n in (0, 1, 500, 63, 64, 65, 3, 1000)]
    grams = language_model.count_grams(pd.DataFrame({"text": texts, "held_out": [i % 3 == 0 for i in range(8)]}), order)
    model = language_model.BackoffAutomaton(grams, 11, 1500)
    got = model.score(grams.texts)
    monkeypatch.setattr(language_model, "STRETCH", 10_000)
    assert got == pytest.approx(model.score(grams.texts))


@pytest.mark.parametrize("order", [2, 3, 4])
def test_probabilities_in_every_state_sum_to_one(order):
    block = pd.DataFrame({"text": [b"a b a b c", b"b a b a", b"", b"c c a b d"], "held_out": [False, False, False, True]})
    grams = language_model.count_grams(block, order)
    words = grams.counts[:grams.width]
    model = language_model.BackoffAutomaton(grams, vocabulary=int((words > 0).sum()), tokens=int(words.sum()))
    unseen = int((words == 0).sum())
    assert unseen == 1
    for state in (s for s in range(grams.ends[-2]) if s < grams.width or grams.word[s] != language_model.END):
        assert sum(10 ** x for x in model.score([np.array([w]) for w in range(grams.width)], state)) == pytest.approx(1)


def test_exchanged_rows_grow_slower_than_pairs_of_blocks():
    def rows(n):
        exchange = blocks.Exchange.between(n)
        assert exchange.wide * exchange.splits >= n
        teams = -(-n // exchange.wide) if exchange.splits > 1 else 0
        return n * exchange.wide + teams * exchange.wide * exchange.splits

    assert rows(200) == 200 ** 2
    assert rows(125_000) < 2.1 * 125_000 ** 1.5


def test_scoring_nothing(spark):
    docs = spark.createDataFrame([], DOCUMENTS).withColumn("held_out", F.lit(False))
    assert language_model.score_texts(docs).count() == 0
    only = spark.createDataFrame([(1, "a b", True)], "doc_id long, text string, held_out boolean")
    assert [(r["n_known"], r["train_tokens"]) for r in language_model.score_texts(only).collect()] == [(0, 0)]
