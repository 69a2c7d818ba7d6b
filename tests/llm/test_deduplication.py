"""Fingerprints, near-duplicate groups and repeated passages against plain replays."""

import collections
import hashlib
import random
import re

import numpy as np
import pytest
import xxhash

from cardwarden.llm import blocks, simhash, suffixes
from cardwarden.llm.components import connected_components
from tests.llm.corpus import DOCUMENTS, documents


def plain_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(links, nodes):
    root = {n: n for n in nodes}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_groups_equal_a_comparison_of_all_pairs(spark):
    rows = documents()
    prints = {r[0]: plain_fingerprint(r[1]) for r in rows}
    links = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    want = plain_components(links, prints)
    got = simhash.near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).collect()
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in got} == prints
    assert {r["doc_id"]: r["component_id"] for r in got} == want
    assert len(got) == len(rows) and len(set(want.values())) < len(rows)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    got = simhash.near_duplicates(spark.createDataFrame([(None, "a b c d"), (4, "a b c d"), (4, "a b c d"), (2, None)], "doc_id long, text string"))
    assert sorted(((r["doc_id"], r["component_id"]) for r in got.collect()), key=str) == [(2, 2), (4, 4), (4, 4), (None, None)]
    assert simhash.near_duplicates(spark.createDataFrame([], DOCUMENTS)).count() == 0


@pytest.mark.parametrize("frontier", [1 << 20, 50])
def test_trie_join_finds_every_close_pair(frontier, monkeypatch):
    monkeypatch.setattr(simhash, "FRONTIER", frontier)
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(20)]
    values = sorted({c ^ sum(1 << rng.randrange(64) for _ in range(rng.randint(0, 4))) & (1 << 64) - 1 for c in centres for _ in range(20)})
    got = set()
    for a, b in simhash.close_pairs(np.array(values, np.uint64), np.array([0]), 3):
        got |= {(min(p), max(p)) for p in zip(a.tolist(), b.tolist(), strict=True)}
    assert got == {(i, j) for j in range(len(values)) for i in range(j) if (values[i] ^ values[j]).bit_count() <= 3}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 260)] + [(i, 300 + (i + 1) % 30) for i in range(300, 330)]
    links += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)] + [(7, 7)]
    want = plain_components(links, {n for link in links for n in link})
    got = {r["a"]: r["b"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {a: b for a, b in want.items() if a != b}


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    seen = collections.Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                gone[i:i + 200] = b"\1" * 200
        kept = bytes(c for c, g in zip(d, gone, strict=True) if not g)
        out.append((len(d), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest(), kept))
    return out


@pytest.mark.parametrize(("block_bytes", "direct"), [(8 << 20, 256), (20_000, 256), (20_000, 4)])
def test_removal_equals_a_count_of_all_strings(spark, monkeypatch, block_bytes, direct):
    monkeypatch.setattr(blocks, "DIRECT_BLOCKS", direct)
    rows = documents(2)
    # Edits at every distance from each other, so that repeats begin and end everywhere.
    rng, base = random.Random(9), rows[5][1] or ""
    base = base * 3 + "The quick brown fox. " * 15
    for i in range(40):
        at = rng.randrange(len(base))
        rows.append((1000 + i, base[:at] + "#" + base[at + rng.randint(0, 3):], "en", "web", 0))
    want = plain_removal([r[1] for r in rows])
    got = {r["doc_id"]: r for r in suffixes.remove_repeats(spark.createDataFrame(rows, DOCUMENTS), block_bytes=block_bytes).collect()}
    assert len(got) == len(rows)
    for row, expected in zip(rows, want, strict=True):
        r = got[row[0]]
        assert (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"], bytes(r["kept"])) == expected, row[0]


def test_suffix_order_is_the_order_of_the_bytes():
    rng = np.random.default_rng(4)
    data = rng.integers(97, 99, 3000).astype(np.uint8)
    data[1000:1600] = data[100:700]
    start = np.sort(rng.choice(2800, 700, replace=False))
    group = np.sort(rng.integers(0, 5, 700))
    order = suffixes.SuffixOrder(data, start, group).sort()
    text = data.tobytes()
    assert order.tolist() == sorted(range(700), key=lambda i: (group[i], text[start[i]:start[i] + 200]))


def test_colliding_hashes_are_told_apart():
    # Thue-Morse words and their complements have equal polynomial hashes modulo 2**64.
    bits = np.array([i.bit_count() & 1 for i in range(2048)], np.uint8)
    data = np.concatenate((97 + bits, 98 - bits)).astype(np.uint8)
    start = np.arange(len(data) - 199)
    text = data.tobytes()
    seen = collections.Counter(text[i:i + 200] for i in start)
    got = suffixes.repeated_starts(data, start, np.zeros(len(start), int))
    assert got.tolist() == [seen[text[i:i + 200]] > 1 for i in start]


def test_no_rows_and_short_texts(spark):
    assert suffixes.remove_repeats(spark.createDataFrame([], DOCUMENTS)).count() == 0
    got = suffixes.remove_repeats(spark.createDataFrame([(1, "short"), (2, None)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], bytes(r["kept"]), r["n_removed"]) for r in got) == [(1, b"short", 0), (2, b"", 0)]


def test_very_long_texts_are_compared_whole(spark):
    long = random.Random(8).randbytes(1_300_000).hex()[:1_300_000]
    got = suffixes.remove_repeats(spark.createDataFrame([(1, "<" + long), (2, long[:1_200_000] + ">")], "doc_id long, text string"))
    assert {r["doc_id"]: (r["n_removed"], bytes(r["kept"]).decode()) for r in got.collect()} == {
        1: (1_200_000, "<" + long[1_200_000:]), 2: (1_200_000, ">")}
