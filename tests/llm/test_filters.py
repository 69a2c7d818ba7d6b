"""Quality rules, URL rules and toxicity."""

import collections
import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from cardwarden.llm import quality, toxicity, url_rules
from tests.llm.corpus import DOCUMENTS, documents, sentence

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = collections.Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def test_accepted_documents_are_those_that_pass(spark):
    docs = spark.createDataFrame(documents(3), DOCUMENTS)
    want = {r["doc_id"] for r in quality.ledger(docs).where(quality.passes(F.col("failed"), "v2")).collect()}
    assert {r["doc_id"] for r in quality.accepted_documents(docs).collect()} == want != set()


def test_ledger_measures_equal_plain_counts(spark):
    rows = documents(3) + [(900, "a b c a b c a b # $$ | x", "en", "web", 0), (901, "p q p q p q\nx\nx\n \n \nx", "en", None, 0)]
    got = quality.ledger(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) for r in got} == {
        r[0]: plain_measures(r[1]) for r in rows}
    for r in got:
        assert bool(r["failed"] & quality.mask(("too_few_words",))) == (r["n_words"] < 50)
        assert bool(r["failed"] & quality.mask(("repeated_phrases",))) == (100 * r["n_repeat_words"] > 50 * r["n_words"])


def test_ablations_count_what_each_rule_rejects_alone(spark):
    a, b = quality.mask(("too_few_words",)), quality.mask(("repeated_phrases",))
    rows = spark.createDataFrame([(0,), (a,), (a,), (a | b,), (b,), (a | quality.mask(("symbols",)),)], "failed int")
    got = {r["rule"]: (r["failed"], r["failed_alone"]) for r in quality.ablations(rows, "v1").collect()}
    assert got == {"too_few_words": (4, 3), "repeated_phrases": (2, 1)}
    assert rows.where(quality.passes(F.col("failed"), "v1")).count() == 1
    assert quality.ledger(spark.createDataFrame([], DOCUMENTS)).count() == 0


def test_every_rule_has_its_bit():
    assert tuple(quality._failures(F.col("m"))) == quality.RULES


URLS = [
    ("http://A.Example.ORG/es/1", "a.example.org", "/es/1", "example.org/es/", "block"),
    ("https://example.org/en/12?q=/es/", "example.org", "/en/12", "example.org/en/1", "block"),
    ("https://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://b.com/de/9#top", "b.com", "/de/9", "com/de/", "block"),
    ("x://b.com?/de/", "b.com", "", None, "allow"),
    ("http://first.com/a://second.org/", "first.com", "/a://second.org/", None, "allow"),
    ("no scheme", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_explicit_url_rules(spark):
    rows = [(i, u[0]) for i, u in enumerate(URLS)]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string")).orderBy("page_id").collect()
    assert [tuple(r)[1:4] for r in got] == [u[1:4] for u in URLS]
    assert [r["verdict"] for r in got if r["rule"]] == [u[4] for u in URLS if u[3]]
    assert url_rules.judge_urls(spark.createDataFrame([], "page_id long, url string")).count() == 0


def test_mined_rules_judge_other_hosts(spark):
    rng, hosts = random.Random(2), ["pills.example", "news.example", "blog.example"]
    rules = (("block", "pills.example.com/"), ("allow", "news.example.com/"), ("allow", "blog.example.com/"))
    rows = [(i, f"http://{rng.choice(hosts)}.{rng.choice(['com', 'net'])}/{rng.choice(['a', 'b'])}/{i}") for i in range(400)]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules).collect()
    assert {(r["host"], r["verdict"]) for r in got if r["rule"] is None} == {
        ("pills.example.net", "block"), ("news.example.net", "allow"), ("blog.example.net", "allow")}


def test_rules_are_mined_from_every_label_and_segment(spark):
    rng = random.Random(3)
    rows, labelled = [], (("block", "site.com/"), ("allow", "site.org/"))
    for i in range(400):
        bad = i % 2 == 0
        end = ("com" if bad else "org") if i % 4 < 2 else "net"  # half of the URLs have no explicit rule
        deep = [f"{'shady' if bad else 'fine'}.c.b.a", "c.b.a"][i % 3 == 0]
        segments = ["x"] * 4 + (["spam" if bad else "ham"] if i % 3 == 0 else [])
        rows.append((i, f"http://{deep}.site.{end}/{'/'.join(segments)}/{rng.choice('pq')}"))
    rows.append((400, "http://site.com/" + "/".join(f"s{'i' * k}" for k in range(800))))
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labelled).collect()
    assert all(r["verdict"] == ("block" if r["page_id"] % 2 == 0 else "allow") for r in got)


def test_mined_verdicts_equal_counts_of_all_token_sets(spark):
    rng = random.Random(4)
    rules, rows = (("block", "com/"), ("allow", "org/")), []
    for i in range(500):
        end = rng.choice(["com", "org", "net"])
        host = rng.choice(["a", "b", "c"] if end == "com" else ["b", "c", "d", "d"])
        rows.append((i, f"http://{host}.{end}/{rng.choice('klm')}/{rng.choice('uvw' if end == 'org' else 'wxy')}"))

    def tokens(url):
        host, *path = url.removeprefix("http://").split("/")
        return {*("host:" + x for x in host.split(".")), *("path:" + x for x in path)}

    def subsets(found):
        return [frozenset(c) for n in (1, 2, 3) for c in itertools.combinations(sorted(found), n)]

    label = {"com": "block", "org": "allow"}
    known = [(tokens(u), label[u[9:12]]) for _, u in rows if u[9:12] in label]
    all_sets = collections.Counter(a for t, _ in known for a in subsets(t))
    with_verdict = collections.Counter((a, v) for t, v in known for a in subsets(t))
    want = {}
    for i, url in rows:
        fits = [(with_verdict[a, v] / all_sets[a], with_verdict[a, v], v) for a in subsets(tokens(url)) for v in ("allow", "block")
                if with_verdict[a, v] >= 0.02 * len(known) and with_verdict[a, v] >= 0.7 * all_sets[a]]
        want[i] = label.get(url[9:12]) or max(fits, default=(0, 0, "allow"))[2]
    got = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules, 0.02, 0.7).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == want
    assert len({want[i] for i, u in rows if ".net" in u}) == 2


def plain_segments(weights):
    """All maximal scoring segments by definition: take the best one, then look left and right of it."""
    best = max(((sum(weights[i:j]), i - j, i, j) for i in range(len(weights)) for j in range(i + 1, len(weights) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, i, j = best
    return plain_segments(weights[:i]) + [(i, j - 1, total)] + [(a + j, b + j, s) for a, b, s in plain_segments(weights[j:])]


@pytest.mark.parametrize("seed", range(30))
def test_segments_are_the_maximal_ones(seed):
    rng = random.Random(seed)
    weights = [rng.choice([-1.0, -1.0, -1.0, rng.uniform(0.3, 4)]) for _ in range(25)]
    got = toxicity.segments([(i, w) for i, w in enumerate(weights) if w > 0], 1.0)
    assert [(a, b, round(s, 6)) for a, b, s in got] == [(a, b, round(s, 6)) for a, b, s in plain_segments(weights)]


def test_held_out_toxic_texts_are_found(spark):
    rng, rude = random.Random(6), ["grumble", "snarl", "Blockhead", "nitwit"]  # harmless stand-ins for insults
    rows, labels = [], []
    for i in range(600):
        words = sentence(rng, rng.randint(20, 200)).split()
        if i % 4 == 0:
            at = rng.randrange(len(words))
            words[at:at] = rng.choices(rude, k=8)
        rows.append((i, " ".join(words)))
        labels.append((i, int(i % 4 == 0), "extra"))
    rows += [(1000, None), (1001, ""), (1000, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int, text string").where("doc_id % 3 <> 1"))
    got = toxicity.score(docs, model).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"] for r in got if r["score"] >= toxicity.THRESHOLD} == {i for i in range(0, 600, 4)}
    assert all(r["passages"] for r in got if r["doc_id"] < 600 and r["doc_id"] % 4 == 0)


def test_clean_words_that_begin_like_insults_stay_clean(spark):
    rng, rows = random.Random(8), []
    common = "the house by river was old and we walked home after dinner with friends".split()
    # Made-up texts: mild insults, and everyday words with the same first letters.
    for i in range(600):
        words = rng.choices(common, k=rng.randint(20, 80))
        words[5:5] = rng.choices(["pathetic", "loser", "worthless"] if i % 4 == 0 else ["path", "lose", "worth"], k=6)
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score(docs, toxicity.train(docs.drop("toxic"), docs.drop("text").where("doc_id % 3 <> 1"))).collect()
    assert {r["doc_id"] for r in got if r["score"] >= toxicity.THRESHOLD} == set(range(0, 600, 4))


@pytest.mark.parametrize(("letters", "rude"), [("山川田木水火土日月人口手足目耳", "石頭"), ("กขคงจชดตนบปมยรลวสหอ", "หัวดื้อ")])
def test_texts_without_spaces_are_read_to_the_end(spark, letters, rude):
    rng, rows = random.Random(9), []
    # Made-up runs of letters; the stand-in for an insult comes late in the run.
    for i in range(400):
        run = "".join(rng.choices(letters, k=rng.randint(30, 60)))
        rows.append((i, run + rude * 3 + run[:9] if i % 4 == 0 else run, int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = toxicity.score(docs, toxicity.train(docs.drop("toxic"), docs.drop("text").where("doc_id % 3 <> 1"))).collect()
    assert {r["doc_id"] for r in got if r["score"] >= toxicity.THRESHOLD} == set(range(0, 400, 4))


def test_tokens_are_whole_words():
    assert toxicity.tokens("Worthless, worth 12 it's हिन्दी") == ["worthless", "worth", "it", "s", "हिन्दी"]
    assert toxicity.tokens("ab日本語c 字") == ["ab", "日本", "本語", "c", "字"]


def test_no_labels_still_scores(spark):
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    model = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r["score"] < toxicity.THRESHOLD for r in toxicity.score(docs, model).collect()] == [True]
    assert toxicity.score(docs.where(F.lit(False)), model).count() == 0
