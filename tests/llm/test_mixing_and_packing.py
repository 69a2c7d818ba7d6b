"""Source mixing and sequence packing."""

import collections
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardwarden.llm import mixing, packing
from tests.llm.corpus import DOCUMENTS, documents

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def plain_targets(sizes):
    """Share the budget by weight again and again until no target is above twice its source's size."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}
    full, budget = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in full]
        left = budget - sum(full.values())
        share = {s: left * weight[s] / sum(weight[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] >= 2 * sizes[s]]
        if not above:
            return {**full, **share}
        full |= {s: 2 * sizes[s] for s in above}


@pytest.mark.parametrize("seed", [1, 4])
def test_mix_meets_targets(spark, seed):
    rows = documents(seed, 300)
    docs = spark.createDataFrame(rows, DOCUMENTS)
    size = {r[0]: len(re.findall(r"[^\x20\x09-\x0D]+", r[1] or "")) for r in rows}
    sources = collections.Counter()
    for r in rows:
        sources[r[3]] += size[r[0]]
    targets = plain_targets(sources)
    got = {r["doc_id"]: r for r in mixing.weighted_mix(docs).collect()}
    taken = collections.Counter()
    for r in rows:
        g = got[r[0]]
        assert g["size"] == size[r[0]] and g["source_size"] == sources[r[3]] and len(g["taken_at"]) <= 2
        assert g["target"] == pytest.approx(targets[r[3]])
        taken[r[3]] += g["size"] * len(g["taken_at"])
    longest = max(size.values())
    assert all(abs(taken[s] - targets[s]) <= longest for s in sources)
    assert 0 <= 1.5 * sum(size.values()) - sum(taken.values()) <= longest
    assert {r["doc_id"]: r["taken_at"] for r in mixing.weighted_mix(docs.repartition(5)).collect()} == {i: r["taken_at"] for i, r in got.items()}
    mixed = mixing.mixture(docs).collect()
    assert collections.Counter(r["doc_id"] for r in mixed) == {i: len(r["taken_at"]) for i, r in got.items() if r["taken_at"]}


def test_mix_of_nothing(spark):
    assert mixing.weighted_mix(spark.createDataFrame([], DOCUMENTS)).count() == 0
    assert [r["taken_at"] for r in mixing.weighted_mix(spark.createDataFrame([(1, None, "en", None, 0)], DOCUMENTS)).collect()] == [[]]


def test_pieces_hold_the_tokenizers_ids(spark):
    rows = documents(5)
    separated = ["a\x1cb", "\x1c", " \x1d\x1e x\x1f. one,\x1c two\x85three\xa0\x1ffour\u2028\x1d", "\x1f\n\x1f" * 3000]
    # Letters that change their length or their marks when the tokenizer normalises them.
    separated += ["BELEDİYESİ, ŞİRKETİ. İ, İ.", "\ufb46, \ufb46. \u0f57. a\u0f57,", "Straße. É, e\u0301. ΣΑΣ. ſ. K, ŉ."]
    rows += [(len(rows) + i, t, "en", "web", len(t)) for i, t in enumerate(separated)]
    tokenizer = Tokenizer.from_file(TOKENIZER)
    packed = packing.pack(spark.createDataFrame(rows, DOCUMENTS), TOKENIZER).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in packed:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for key, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        want = [(i, at, len(ids[at:at + 4096]), zlib.crc32(np.array(ids[at:at + 4096], "<u4").tobytes())) for i, at in enumerate(range(0, len(ids), 4096))]
        assert sorted((r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in by_doc[key]) == want, key
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 4096
    assert len(by_sequence) <= 1.02 * sum(r["length"] for r in packed) / 4096 + 1


def test_best_fit_chooses_the_tightest_open_bin():
    rng = random.Random(1)
    lengths = [rng.randint(1, 100) for _ in range(3000)]
    space, opened, bins = {}, 0, []
    for n in lengths:
        fits = [b for b, s in space.items() if s >= n]
        tightest = min((space[b] for b in fits), default=None)
        bins.append(tightest)
        if fits:
            b = next(b for b in fits if space[b] == tightest)
        else:
            b, opened = opened, opened + 1
            space[b] = 100
        space[b] -= n
        if not space[b]:
            del space[b]
        if len(space) > 20:
            del space[min(space, key=space.get)]
    got, offsets = packing.best_fit(lengths, 100, 20)
    assert max(got) + 1 == opened
    assert [100 - o if o else None for o in offsets] == bins


def test_packing_nothing_and_repeated_rows(spark):
    assert packing.pack(spark.createDataFrame([], DOCUMENTS), TOKENIZER).count() == 0
    got = packing.pack(spark.createDataFrame([(1, None), (1, None)], "doc_id long, text string"), TOKENIZER).collect()
    assert sorted(r["offset"] for r in got) == [0, 1]
