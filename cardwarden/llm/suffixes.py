"""Remove passages that repeat anywhere in a corpus, byte by byte.

A byte goes when a window of 200 bytes over it also starts somewhere else.
Comparing all windows with each other would need a suffix order of the whole
corpus; three steps with packed exchanges between blocks of documents and
shards of the key space (see ``blocks``) narrow that down:

1. Each window is filed under its anchor, the smallest hash among its 100-byte
   substrings.  Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a document is a short list of runs of windows.
2. Runs whose anchor occurs once are unique.  Runs that occur twice in full
   repeat in full.  For the rest, one copy of each distinct run's text goes to
   the anchor's shard.
3. The shard sorts the suffixes that start at the runs' windows, anchor by
   anchor; a window repeats when it shares 200 bytes with its neighbour in
   that order.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.blocks import BLOCK_BYTES, Exchange, in_blocks, in_order, pack_keys, shard_bounds, unpack_keys
from cardwarden.llm.common import unused

WINDOW = 200
ANCHOR = 100
BASE = 0x9E3779B97F4A7C15 | 1
CHUNK = 1 << 16

UNIQUE, FULL, FULL_SEND, SEND = range(4)


class PrefixHashes:
    """Polynomial hashes (modulo 2**64) of all substrings from one pass over the bytes."""

    powers = np.ones(1, np.uint64)
    inverses = np.ones(1, np.uint64)

    def __init__(self, data: np.ndarray):
        self._grow(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * self.powers[:len(data)], out=self.sums[1:])

    @classmethod
    def _grow(cls, n: int) -> None:
        if len(cls.powers) < n:
            n = 1 << n.bit_length()
            steps = np.full((2, n), [[BASE], [pow(BASE, -1, 1 << 64)]], np.uint64)
            steps[:, 0] = 1
            cls.powers, cls.inverses = np.multiply.accumulate(steps, axis=1)

    def of(self, start: np.ndarray, length) -> np.ndarray:
        """Hashes of the substrings that begin at ``start``."""
        return (self.sums[start + length] - self.sums[start]) * self.inverses[start]

    def all_of(self, length: int) -> np.ndarray:
        """Hashes of all substrings of one length, in order."""
        return (self.sums[length:] - self.sums[:-length]) * self.inverses[:len(self.sums) - length]


def _scrambled(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _sliding(values: np.ndarray, width: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every window of ``width`` values."""
    span = 1
    while 2 * span <= width:
        values, span = pick(values[:-span], values[span:]), 2 * span
    return pick(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def anchored_runs(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring windows with one anchor: start, number of windows, anchor, digest of the text, again.

    ``data`` holds documents that end at ``ends``; no window crosses an end.
    ``again`` tells that the anchor's substring may occur more than once in
    the document, so that windows may repeat inside one run.  Runs count as equal
    by a cryptographic digest of their bytes, as texts can be built whose
    polynomial hashes collide.  The text is
    worked through in chunks that fit the processor's cache.
    """
    found, width = [], WINDOW - ANCHOR + 1
    for at in range(0, len(data) - WINDOW + 1, CHUNK):
        part = data[at:at + CHUNK + WINDOW - 1]
        hashes, n = PrefixHashes(part), len(part) - WINDOW + 1
        grams = _scrambled(hashes.all_of(ANCHOR))
        least = _sliding(grams, width, np.minimum)
        inner = ends[np.searchsorted(ends, at, "right"):np.searchsorted(ends, at + len(part))] - at
        crossing = np.zeros(n + 1, np.int64)
        np.add.at(crossing, np.minimum(np.maximum(inner - WINDOW + 1, 0), n), 1)
        np.add.at(crossing, np.minimum(inner, n), -1)
        least[np.cumsum(crossing[:-1]) > 0] = 0
        edges = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        counts = np.diff(edges, append=n)
        within = least[edges] > 0
        starts, counts = edges[within], counts[within]
        # A substring is an anchor if it is the smallest of some window around it.
        padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
        anchors = np.flatnonzero(_sliding(padded, width, np.maximum) == grams)
        anchors = anchors[np.argsort(grams[anchors], kind="stable")]
        value, doc = grams[anchors], np.searchsorted(inner, anchors, "right")
        twice = value[1:][(value[1:] == value[:-1]) & (doc[1:] == doc[:-1])]
        view = memoryview(part)
        text = np.frombuffer(b"".join(hashlib.blake2b(view[a:b], digest_size=8).digest() for a, b in zip(
            starts.tolist(), (starts + counts + WINDOW - 1).tolist(), strict=True)), np.uint64)
        # Scrambled again, because the smallest hashes are all small.
        found.append((starts + at, counts, _scrambled(least[starts]), text, np.isin(least[starts], twice)))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64, bool))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


@dataclass
class Runs:
    """All runs of a block, sorted by (anchor, text), and which of them are distinct."""

    data: np.ndarray
    ends: np.ndarray     # where each document ends in data
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    text: np.ndarray
    again: np.ndarray
    first: np.ndarray    # index of the first run of each distinct (anchor, text)
    which: np.ndarray    # number of the distinct run that each run is


def block_runs(texts: list[bytes]) -> Runs:
    data, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum([len(t) for t in texts])
    runs = anchored_runs(data, ends)
    anchor, text = runs[2:4]
    order = np.lexsort((text, anchor))
    anchor, text = anchor[order], text[order]
    new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])))[:len(anchor)]
    return Runs(data, ends, *(x[order] for x in runs), np.flatnonzero(new), np.cumsum(new) - 1)


def _send_runs(shards: int):
    """A block's distinct runs to the shards: anchor, text hash, and 2 if it occurs twice or may repeat inside."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        runs = block_runs(in_order(block)["text"].tolist())
        anchor, text = runs.anchor[runs.first], runs.text[runs.first]
        copies = np.minimum(np.bincount(runs.which, minlength=len(runs.first)), 2).astype(np.uint8)
        flags = copies | (runs.again[runs.first].astype(np.uint8) << 2)
        at = shard_bounds(anchor, shards)
        return pd.DataFrame([(int(block["block"].iloc[0]), s, pack_keys(anchor[a:b]), text[a:b].tobytes(), flags[a:b].tobytes())
                             for s, (a, b) in enumerate(zip(at, at[1:], strict=False)) if a < b],
                            columns=["block", "shard", "anchor", "text", "flags"])

    return run


@dataclass
class SentRuns:
    """The runs that several blocks sent, sorted by (anchor, text, block)."""

    rows: pd.DataFrame
    sizes: list[int]        # number of runs in each row
    order: np.ndarray       # place of each sorted run in the rows as sent
    anchor: np.ndarray
    text: np.ndarray
    flags: np.ndarray
    new_anchor: np.ndarray  # whether a run is the first with its anchor
    new_text: np.ndarray    # whether it is the first of its kind, that is with its anchor and text
    kind: np.ndarray        # number of its kind
    copies: np.ndarray      # by kind

    @classmethod
    def of(cls, rows: pd.DataFrame) -> SentRuns:
        rows = rows.sort_values("block")
        each = [unpack_keys(k) for k in rows["anchor"]]
        anchor = np.concatenate(each)
        text = np.concatenate([np.frombuffer(t, np.uint64) for t in rows["text"]])
        order = np.lexsort((text, anchor))
        a, t, f = anchor[order], text[order], np.concatenate([np.frombuffer(f, np.uint8) for f in rows["flags"]])[order]
        new_anchor = np.concatenate(([True], a[1:] != a[:-1]))
        new_text = new_anchor | np.concatenate(([True], t[1:] != t[:-1]))
        kind = np.cumsum(new_text) - 1
        return cls(rows, [len(k) for k in each], order, a, t, f, new_anchor, new_text, kind, np.bincount(kind, weights=f & 3))

    def told(self, state: np.ndarray) -> pd.DataFrame:
        """The runs' states, to each block in its order."""
        states = np.empty(len(self.order), np.uint8)
        states[self.order] = state
        return pd.DataFrame({"block": self.rows["block"], "shard": self.rows["shard"],
                             "states": [s.tobytes() for s in np.split(states, np.cumsum(self.sizes)[:-1])]})


def _judge_runs(rows: pd.DataFrame) -> pd.DataFrame:
    """Tell each block what is known about its runs, and which texts to send on."""
    runs = SentRuns.of(rows)
    group = np.cumsum(runs.new_anchor) - 1
    open_anchor = (np.bincount(group, weights=runs.new_text)[group] > 1) | (np.bincount(group, weights=runs.flags >> 2)[group] > 0)
    full = np.where(open_anchor & runs.new_text, FULL_SEND, FULL)
    return runs.told(np.where(runs.copies[runs.kind] > 1, full, np.where(open_anchor, SEND, UNIQUE)))


def _merge_runs(exchange: Exchange):
    """A team's distinct runs for each final shard."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        runs, team = SentRuns.of(rows), int(rows["team"].iloc[0])
        again = np.bincount(runs.kind, weights=runs.flags >> 2) > 0
        flags = np.minimum(runs.copies, 2).astype(np.uint8) | (again.astype(np.uint8) << 2)
        anchor, text = runs.anchor[runs.new_text], runs.text[runs.new_text]
        return pd.DataFrame([(team, final, pack_keys(anchor[a:b]), text[a:b].tobytes(), flags[a:b].tobytes())
                             for final, a, b in exchange.bounds(anchor, int(rows["shard"].iloc[0])) if a < b],
                            columns=["block", "shard", "anchor", "text", "flags"])

    return run


def _pass_on_states(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The answers to a team, as answers to its blocks; the first block that has a text sends it."""
    runs = SentRuns.of(rows)
    state = _states(answers)[runs.kind]
    return runs.told(np.where((state == FULL_SEND) & ~runs.new_text, FULL, state))


def _states(answers: pd.DataFrame) -> np.ndarray:
    """The states of a block's distinct runs; shards answer in key order."""
    return np.concatenate([np.frombuffer(s, np.uint8) for s in answers.sort_values("shard")["states"]] or [np.zeros(0, np.uint8)])


def _send_texts(shards: int):
    """The texts that the shards asked for."""

    def run(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        columns = ["block", "shard", "run", "anchor", "windows", "full", "text"]
        if block.empty or answers.empty:
            return pd.DataFrame(columns=columns)
        number, block = int(block["block"].iloc[0]), in_order(block)
        runs, states = block_runs(block["text"].tolist()), _states(answers)
        chosen = np.flatnonzero(states >= FULL_SEND)
        first = runs.first[chosen]
        shard = np.searchsorted(np.array([(i << 64) // shards for i in range(shards)], np.uint64), runs.anchor[first], "right") - 1
        return pd.DataFrame({
            "block": number, "shard": shard, "run": chosen, "anchor": runs.anchor[first].view(np.int64), "windows": runs.windows[first],
            "full": states[chosen] == FULL_SEND,
            "text": [runs.data[s:s + n + WINDOW - 1].tobytes() for s, n in zip(runs.start[first], runs.windows[first], strict=True)],
        })[columns]

    return run


class SuffixOrder:
    """Suffixes of a text, compared within groups over their first ``WINDOW`` bytes.

    The common extension of two suffixes is found by binary search over the
    lengths at which their prefix hashes agree, so a comparison takes
    log2(WINDOW) steps however much they share.
    """

    def __init__(self, data: np.ndarray, start: np.ndarray, group: np.ndarray):
        self.data, self.start, self.group, self.hashes = data, start, group, PrefixHashes(data)
        wide = np.concatenate((data, np.zeros(8, np.uint8)))
        self.head = np.zeros(len(start), np.uint64)  # the first eight bytes as one number
        for i in range(8):
            self.head = (self.head << np.uint64(8)) | wide[start + i]

    def common(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Length of the common extension of suffixes a and b, at most WINDOW."""
        a, b = self.start[a], self.start[b]
        low = np.where(self.hashes.of(a, WINDOW) == self.hashes.of(b, WINDOW), WINDOW, 0)
        open_, high = np.flatnonzero(low == 0), np.full(len(a), WINDOW - 1)
        while len(open_):
            x, y, middle = a[open_], b[open_], (low[open_] + high[open_] + 1) // 2
            same = self.hashes.of(x, middle) == self.hashes.of(y, middle)
            low[open_] = np.where(same, middle, low[open_])
            high[open_] = np.where(same, high[open_], middle - 1)
            open_ = open_[low[open_] < high[open_]]
        return low

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether suffix a sorts strictly before suffix b of its group."""
        length = self.common(a, b)
        at = np.minimum(length, WINDOW - 1)
        return (length < WINDOW) & (self.data[self.start[a] + at] < self.data[self.start[b] + at])

    def sort(self) -> np.ndarray:
        """Bucket by group and first eight bytes, then merge sort all buckets at once.

        Sorted stretches double in length each round.  Each suffix finds its
        place in the neighbouring stretch by binary search; for equal ones the
        left stretch goes first.
        """
        n = len(self.start)
        order = np.lexsort((self.head, self.group))
        group, head = self.group[order], self.head[order]
        begin = np.flatnonzero(np.concatenate(([True], (group[1:] != group[:-1]) | (head[1:] != head[:-1]))))[:n]
        size = np.diff(begin, append=n)
        place, first, last = np.arange(n) - np.repeat(begin, size), np.repeat(begin, size), np.repeat(begin + size, size)
        width, active = 1, np.flatnonzero(last - first > 1)
        while len(active):
            stretch = place[active] // width
            left = stretch % 2 == 0
            other = np.minimum(first[active] + (stretch + np.where(left, 1, -1)) * width, last[active])
            low, high, mine = other.copy(), np.minimum(other + width, last[active]), order[active]
            open_ = np.flatnonzero(low < high)
            while len(open_):
                middle = (low[open_] + high[open_]) // 2
                theirs, own, is_left = order[middle], mine[open_], left[open_]
                # Go right past theirs < own, and from a right stretch also past equals.
                right = self.before(np.where(is_left, theirs, own), np.where(is_left, own, theirs)) == is_left
                low[open_] = np.where(right, middle + 1, low[open_])
                high[open_] = np.where(right, high[open_], middle)
                open_ = open_[low[open_] < high[open_]]
            pair = first[active] + stretch // 2 * 2 * width
            order[pair + place[active] % width + (low - other)] = mine
            width *= 2
            active = active[(last - first)[active] > width]
        return order


def repeated_starts(data: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Which suffixes share their first WINDOW bytes with another one of their group."""
    repeated = np.zeros(len(start), bool)
    if len(start) < 2:
        return repeated
    suffixes = SuffixOrder(data, start, group)
    order = suffixes.sort()
    a, b = order[:-1], order[1:]
    near = (group[a] == group[b]) & (suffixes.head[a] == suffixes.head[b])
    a, b = a[near], b[near]
    equal = suffixes.common(a, b) == WINDOW
    a, b = a[equal], b[equal]
    windows = np.lib.stride_tricks.sliding_window_view(data, WINDOW)
    for i in range(0, len(a), 1 << 16):
        x, y = a[i:i + (1 << 16)], b[i:i + (1 << 16)]
        if (windows[start[x]] != windows[start[y]]).any():
            return _repeated_by_bytes(windows, start, group)
        repeated[x] = repeated[y] = True
    return repeated


def _repeated_by_bytes(windows: np.ndarray, start: np.ndarray, group: np.ndarray) -> np.ndarray:
    """The same without hashes, for texts built so that polynomial hashes collide."""
    counts: dict[tuple[int, bytes], int] = {}
    keys = [(g, windows[s].tobytes()) for g, s in zip(group.tolist(), start.tolist(), strict=True)]
    for key in keys:
        counts[key] = counts.get(key, 0) + 1
    return np.array([counts[key] > 1 for key in keys])


def _sort_texts(rows: pd.DataFrame) -> pd.DataFrame:
    """For every run that does not repeat in full: which of its windows repeat, as a bit string."""
    rows = rows.sort_values(["anchor", "block", "run"], ignore_index=True)
    windows = rows["windows"].to_numpy(np.int64)
    data = np.frombuffer(b"".join(rows["text"]), np.uint8)
    base = np.cumsum(windows + WINDOW - 1) - (windows + WINDOW - 1)
    begin = np.cumsum(windows) - windows
    start = np.arange(windows.sum()) + np.repeat(base - begin, windows)
    repeated = repeated_starts(data, start, np.repeat(rows["anchor"].to_numpy(), windows))
    some = np.add.reduceat(repeated, begin) > 0 if len(begin) else np.zeros(0, bool)
    chosen = np.flatnonzero(~rows["full"].to_numpy(bool) & some)
    return pd.DataFrame({"block": rows["block"].iloc[chosen], "run": rows["run"].iloc[chosen],
                         "repeats": [np.packbits(repeated[begin[i]:begin[i] + windows[i]]).tobytes() for i in chosen]})


REMOVED = "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _cut(with_text: bool):
    """Remove the bytes under repeated windows."""

    def run(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in REMOVED.split(", ")]
        if block.empty:
            return pd.DataFrame(columns=names)
        block = in_order(block)
        texts, known = block["text"].tolist(), answers["states"].notna()
        runs, states = block_runs(texts), _states(answers[known])
        state = states[runs.which] if len(states) else np.full(len(runs.which), UNIQUE)
        # +1 where a stretch of repeated windows begins, -1 behind its last byte.
        edges = np.zeros(len(runs.data) + 1, np.int64)
        whole = (state == FULL) | (state == FULL_SEND)
        np.add.at(edges, runs.start[whole], 1)
        np.add.at(edges, (runs.start + runs.windows)[whole] + WINDOW - 1, -1)
        partial = dict(zip(answers["run"][~known], answers["repeats"][~known], strict=True))
        for i in np.flatnonzero(state == SEND):
            if bits := partial.get(runs.which[i]):
                repeats = np.unpackbits(np.frombuffer(bits, np.uint8), count=runs.windows[i]).astype(np.int8)
                steps = np.diff(repeats, prepend=0, append=0)
                np.add.at(edges, runs.start[i] + np.flatnonzero(steps > 0), 1)
                np.add.at(edges, runs.start[i] + np.flatnonzero(steps < 0) + WINDOW - 1, -1)
        gone, out = np.cumsum(edges)[:-1] > 0, []
        for key, text, end in zip(block["doc_id"], texts, runs.ends, strict=True):
            cut = gone[end - len(text):end]
            kept = np.frombuffer(text, np.uint8)[~cut].tobytes() if cut.any() else text
            spans = int((np.diff(cut.astype(np.int8), prepend=0) > 0).sum())
            out.append((key, kept if with_text else None, len(text), int(cut.sum()), spans, hashlib.sha256(kept).hexdigest()))
        return pd.DataFrame(out, columns=names)

    return run


def remove_repeats(docs: DataFrame, with_text: bool = True, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Every document without the bytes that lie under a repeated 200-byte string.

    Returns doc_id, kept (the remaining bytes, null unless ``with_text``),
    n_bytes, n_removed, n_spans (maximal removed stretches) and kept_sha256.
    All copies of a repeated string go, also within one document; strings never
    cross documents.  Null texts count as empty; texts under 200 bytes stay as
    they are; repeated rows repeat each other's text.
    """
    blocks, count = in_blocks(docs, block_bytes=block_bytes)
    by_block, exchange = blocks.groupBy("block"), Exchange.between(count)
    runs = by_block.applyInPandas(_send_runs(exchange.wide), "block int, shard int, anchor binary, text binary, flags binary")
    judged = exchange.answers(runs, ["shard"], _judge_runs, _merge_runs(exchange), _pass_on_states, "block int, shard int, states binary")
    sent = by_block.cogroup(judged.groupBy("block")).applyInPandas(
        _send_texts(count), "block int, shard int, run int, anchor long, windows long, full boolean, text binary")
    partly = sent.groupBy("shard").applyInPandas(_sort_texts, "block int, run int, repeats binary")
    answers = judged.unionByName(partly, allowMissingColumns=True)
    return by_block.cogroup(answers.groupBy("block")).applyInPandas(_cut(with_text), REMOVED)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents' rows with repeated passages cut from ``text``, and ``n_chars`` to match if there is one.

    A cut may fall inside a character; what is left of such a character goes
    too.  Rows that share a doc_id get the same text.
    """
    key, left = unused(docs, "cut_id"), unused(docs, "cut_text")
    cut = remove_repeats(docs).where("n_removed > 0").dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias(key), F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "").alias(left))
    text = F.when(F.col(left).isNotNull(), F.col(left)).otherwise(F.col("text"))
    changed = {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return docs.join(cut, F.col("doc_id").eqNullSafe(F.col(key)), "left").withColumns(changed).select(*docs.columns)
