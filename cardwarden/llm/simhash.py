"""Near-duplicate detection with SimHash fingerprints and a binary trie self-join.

Fingerprints within three bits of each other agree in at least one of four
16-bit blocks.  The distinct fingerprints are dealt out by (block number,
block value); each task holds the fingerprints of its blocks as one binary
trie and walks pairs of trie nodes down together, adding up differing bits
and dropping a pair as soon as the bits exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import saved
from cardwarden.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
FRONTIER = 1 << 20


def fingerprint(text: bytes | None, width: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a text's word shingles, A-Z taken as a-z; 0 without words.

    A bit is set when more than half of the shingle hashes have it set.
    """
    parts = (text or b"").lower().split()
    if not parts:
        return 0
    joined = b" ".join(parts)
    ends = np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts)) + 1)
    last = ends[width - 1:] - 1 if len(parts) >= width else ends[-1:] - 1
    first = np.concatenate(([0], ends))[:len(last)]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(first.tolist(), last.tolist(), strict=True)), "<u8", len(last))
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (the 64 bits as a signed long) of every whole text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([fingerprint(t.as_py(), width) for t in batch.column(1)], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(values: np.ndarray, starts: np.ndarray, budget: int, bits: int = 64) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of values within ``budget`` differing bits, inside each group.

    ``values`` are distinct and sorted within the groups that begin at
    ``starts``; a range of the sorted values that share their leading bits is a
    trie node.  Pairs of nodes descend together, all pairs of a level at once;
    a frontier that grows too long is split and finished part by part.
    """
    ones = {}

    def split(low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
        """Where a node's second child begins."""
        if bit not in ones:
            ones[bit] = np.concatenate(([0], np.cumsum((values >> np.uint64(bit)) & np.uint64(1), dtype=np.int64)))
        return high - (ones[bit][high] - ones[bit][low])

    ends = np.append(starts[1:], len(values))
    stack = [(bits - 1, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        bit, (al, ah, bl, bh, spent) = stack.pop()
        single = (ah - al == 1) & (bh - bl == 1)
        a, b = al[single], bl[single]
        near = (np.bitwise_count(values[a] ^ values[b]) <= budget) & (a != b)
        if near.any():
            yield a[near], b[near]
        al, ah, bl, bh, spent = (x[~single] for x in (al, ah, bl, bh, spent))
        if bit < 0 or not len(al):
            continue
        same, am, bm = al == bl, split(al, ah, bit), split(bl, bh, bit)
        down = np.concatenate([
            np.stack([al, am, bl, bm, spent]), np.stack([am, ah, bm, bh, spent]), np.stack([al, am, bm, bh, spent + 1]),
            np.stack([am, ah, bl, bm, spent + 1])[:, ~same]], axis=1)
        down = down[:, (down[0] < down[1]) & (down[2] < down[3]) & (down[4] <= budget)]
        stack += [(bit - 1, down[:, i:i + FRONTIER]) for i in range(0, down.shape[1], FRONTIER)]


def _link(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Union by smallest index of all pairs (a, b), in place."""
    while True:
        ra, rb = root[a], root[b]
        differ = ra != rb
        if not differ.any():
            return
        a, b, ra, rb = a[differ], b[differ], ra[differ], rb[differ]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while (root != (up := root[root])).any():
            root[:] = up


def _trie_join(budget: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(list(batches) or [pd.DataFrame({"block": [], "fingerprint": [], "id": []})], ignore_index=True)
        if rows.empty:
            return
        value = rows["fingerprint"].to_numpy(np.int64).view(np.uint64)
        block = rows["block"].to_numpy(np.uint64)
        part = (value >> (block * np.uint64(16))) & np.uint64(0xFFFF)
        order = np.lexsort((value, part, block))
        value, group, ids = value[order], (block * np.uint64(1 << 16) + part)[order], rows["id"].to_numpy(np.int64)[order]
        starts = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
        root = np.arange(len(value))
        for a, b in close_pairs(value, starts, budget):
            _link(root, a, b)
        linked = root != np.arange(len(value))
        yield pd.DataFrame({"a": ids[linked], "b": ids[root[linked]]})

    return run


def link_fingerprints(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (a, b) that join all distinct fingerprints (fingerprint, id) within ``max_distance`` <= 3 bits.

    Each task sends a spanning tree of what it has linked, at most one link
    per fingerprint and block, never all pairs of a dense group.
    """
    if not 0 <= max_distance <= 3:
        raise ValueError("four blocks find distances up to 3 bits")
    dealt = prints.select("fingerprint", "id", F.explode(F.array(*map(F.lit, range(4)))).alias("block"))
    part = F.expr("shiftrightunsigned(fingerprint, block * 16)").bitwiseAND(F.lit(0xFFFF))
    return dealt.withColumn("part", part).repartition("block", "part").select(
        "block", "fingerprint", "id").mapInPandas(_trie_join(max_distance), "a long, b long")


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """doc_id, fingerprint and component_id, the smallest doc_id reachable over links, for every row.

    Null and empty texts have fingerprint 0 and link like any other.  Repeated
    rows share their component; rows with a null id take part in none of the
    links and are their own component (null).
    """
    prints = saved(fingerprints(docs, width), "simhash")
    distinct = saved(prints.where("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "simhash-distinct")
    stars = connected_components(link_fingerprints(distinct, max_distance)).select(F.col("a").alias("id"), F.col("b").alias("root"))
    classes = saved(distinct.join(stars, "id", "left").select("fingerprint", F.coalesce("root", "id").alias("component_id")), "simhash-classes")
    return prints.join(classes, "fingerprint", "left").select(
        "doc_id", "fingerprint", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def distinct_documents(docs: DataFrame, width: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, once; rows without an id all stay."""
    first = near_duplicates(docs, width, max_distance).where("doc_id = component_id").select("doc_id").distinct()
    kept = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.where(F.col("doc_id").isNull()))
