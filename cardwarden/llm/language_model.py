"""Score texts with smoothed n-grams compiled into a weighted backoff automaton.

States of the automaton are the contexts that may come before a word: the last
``order - 1`` words or fewer.  An arc reads a next word seen in that context, a
failure arc leads to the context without its first word, and the root state
reads any word.  A text is scored in one pass from left to right that carries
the state and adds up log-probabilities.

The model grows with the corpus and is never in one place: each block of
documents gathers the corpus-wide counts of just the n-grams it contains and
builds its own part of the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.blocks import BLOCK_BYTES, Exchange, in_blocks, in_order, pack_counts, pack_keys, shard_bounds, unpack_counts, unpack_keys

DISCOUNT = 0.5
PRIOR = 20.0
ORDER = 3
SLICE_WORDS = 1 << 17
STRETCH = 64  # words of a long text that are read in one go
FALSE_MATCH_BITS = 20  # an unseen n-gram passes for a seen one at most once in 2**20 times
END = 0    # local number of the end token, which is also the state before a text
ROOT = -1  # the state without context


@dataclass
class Grams:
    """The n-grams of one block, words first, then pairs and so on, and their counts in its training documents."""

    texts: list[np.ndarray]  # local word numbers of each document, with the end token
    keys: np.ndarray         # corpus-wide keys
    counts: np.ndarray       # training counts in the order of keys
    context: np.ndarray      # number of the n-gram without its last word; ROOT for words
    word: np.ndarray         # its last word
    shorter: np.ndarray      # number of the n-gram without its first word; ROOT for words
    width: int               # number of words
    ends: list[int]          # where the n-grams of each order end
    found: np.ndarray        # by order and place in the joined texts: the n-gram that ends there, or ROOT

    def slices(self, words: int = SLICE_WORDS) -> Iterator[Grams]:
        """The same for a few texts at a time, with numbers of their own, so that an automaton stays small."""
        ends = np.cumsum([len(t) for t in self.texts])
        own = np.full(len(self.keys) + 1, ROOT, np.int32)  # own numbers; the last place is that of ROOT
        first = begin = 0
        while first < len(self.texts):
            last = max(first + 1, int(np.searchsorted(ends, begin + words, "right")))
            found, here = self.found[:, begin:ends[last - 1]], np.zeros(len(own), bool)
            here[found] = True
            used = np.flatnonzero(here[:-1])
            own[used] = np.arange(len(used))
            bounds = np.searchsorted(used, [self.width, *self.ends]).tolist()
            yield Grams([own[t] for t in self.texts[first:last]], self.keys[used], self.counts[used], own[self.context[used]],
                        own[self.word[used]], own[self.shorter[used]], bounds[0], bounds[1:], own[found])
            first, begin = last, int(ends[last - 1])


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def numbered_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Numbers of all words (A-Z in lower case) with an end token behind each text, the texts' lengths, and the words by number.

    All texts are cut at once: what is left without white space is one Arrow
    column of words, which Arrow numbers.
    """
    data = np.frombuffer(b" ".join([*texts, b""]).lower(), np.uint8)
    letter = (data != 32) & ((data < 9) | (data > 13))
    edges = np.diff(letter, prepend=False)  # where words begin and end; the last byte is a space
    begin, end = np.flatnonzero(edges & letter), np.flatnonzero(edges & ~letter)
    offsets = np.concatenate(([0], np.cumsum(end - begin)))
    column = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(data[letter])])
    found = column.dictionary_encode()
    last = np.searchsorted(begin, np.cumsum([len(t) + 1 for t in texts]))  # number of words up to the end of each text
    ids = np.insert(found.indices.to_numpy().astype(np.int64) + 1, last, END)
    return ids, np.diff(last, prepend=0) + 1, [b"", *found.dictionary.to_pylist()]


def count_grams(block: pd.DataFrame, order: int = ORDER) -> Grams:
    """Words (A-Z in lower case) and n-grams up to ``order`` of a block in the order of ``in_order``.

    Keys are 64-bit hashes.
    """
    after, lengths, vocabulary = numbered_words(block["text"].tolist())
    texts, width = np.split(after, np.cumsum(lengths)[:-1]), len(vocabulary)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocabulary), np.uint64, width)
    place = np.arange(len(after)) - np.repeat(np.cumsum(lengths) - lengths, lengths)  # of a word in its text
    learned = np.repeat(~block["held_out"].to_numpy(bool), lengths)
    keys, counts = [hashes], [np.bincount(after[learned], minlength=width)]
    context, word, shorter = [np.full(width, ROOT, np.int32)], [np.arange(width, dtype=np.int32)], [np.full(width, ROOT, np.int32)]
    found = np.full((order, len(after)), ROOT, np.int32)
    found[0] = after
    ending, ends = after, [width]  # ``ending``: the longest n-gram so far that ends at each word
    for n in range(2, order + 1):
        before = np.where(place > 0, np.roll(ending, 1), END)
        at = np.flatnonzero(place >= n - 2)  # the start of a text counts as one word before it
        grams, which = np.unique(before[at] * width + after[at], return_inverse=True)
        context.append((grams // width).astype(np.int32))
        word.append((grams % width).astype(np.int32))
        shorter.append(np.empty(len(grams), np.int32))
        shorter[-1][which] = ending[at]  # the same wherever the n-gram stands
        keys.append(_mixed(_mixed(np.concatenate(keys)[context[-1]] if n > 2 else hashes[context[-1]]) + hashes[word[-1]]))
        counts.append(np.bincount(which[learned[at]], minlength=len(grams)))
        ending = ending.copy()
        ending[at] = found[n - 1, at] = ends[-1] + which
        ends.append(ends[-1] + len(grams))
    return Grams(texts, *map(np.concatenate, (keys, counts, context, word, shorter)), width, ends, found)


def spare_bits(docs: DataFrame, order: int) -> int:
    """How many low bits the keys of longer n-grams can do without.

    A corpus of n bytes has about n / 4 words, and as many n-grams of each
    order.  Words always keep their whole keys, so that their counts are exact.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 64 - min(64, max(48, (total * (order - 1) // 4).bit_length() + FALSE_MATCH_BITS))


def _parts(grams: Grams, spare: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys of the words and of all longer n-grams, each with the n-grams' numbers in that order."""
    parts = []
    for first, keys in ((0, grams.keys[:grams.width]), (grams.width, grams.keys[grams.width:] >> np.uint64(spare) << np.uint64(spare))):
        by_key = np.argsort(keys, kind="stable")
        parts.append((keys[by_key], first + by_key))
    return parts


def _send(shards: int, order: int, spare: int):
    """A block's distinct keys and counts, one row for every shard of the words and of the longer n-grams."""

    def run(block: pd.DataFrame) -> pd.DataFrame:
        grams, rows = count_grams(in_order(block), order), []
        for part, (keys, which) in enumerate(_parts(grams, spare)):
            at, counts = shard_bounds(keys, shards), grams.counts[which]
            keys_spare = np.uint64(spare if part else 0)
            rows += [(int(block["block"].iloc[0]), s, part, pack_keys(keys[a:b] >> keys_spare), pack_counts(counts[a:b]))
                     for s, (a, b) in enumerate(zip(at, at[1:], strict=False))]
        return pd.DataFrame(rows, columns=["block", "shard", "part", "keys", "counts"])

    return run


def _added_up(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The distinct keys of all rows, their summed counts, and where each row's keys are among them."""
    keys = [unpack_keys(k) for k in rows["keys"]]
    counts = np.concatenate([unpack_counts(c, len(k)) for c, k in zip(rows["counts"], keys, strict=True)])
    distinct, which = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(which, weights=counts, minlength=len(distinct)).astype(np.int64)
    return distinct, totals, np.split(which, np.cumsum([len(k) for k in keys])[:-1])


ANSWERS = "block int, shard int, part int, n long, counts binary, vocabulary long, tokens long"


def _told(rows: pd.DataFrame, totals: np.ndarray, places: list[np.ndarray], vocabulary: int, tokens: int) -> pd.DataFrame:
    """To every block: the totals of its keys in its order, and the shard's word totals."""
    return pd.DataFrame([(block, shard, part, len(at), pack_counts(totals[at]), vocabulary, tokens)
                         for block, shard, part, at in zip(rows["block"], rows["shard"], rows["part"], places, strict=True)],
                        columns=[c.split()[0] for c in ANSWERS.split(", ")])


def _answer(rows: pd.DataFrame) -> pd.DataFrame:
    _, totals, places = _added_up(rows)
    is_words = rows["part"].iloc[0] == 0
    return _told(rows, totals, places, int((totals > 0).sum()) if is_words else 0, int(totals.sum()) if is_words else 0)


def _merge(exchange: Exchange, spare: int):
    """A team's distinct keys and counts for each final shard."""

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        keys, totals, _ = _added_up(rows)
        team, shard, part = (int(rows[c].iloc[0]) for c in ("team", "shard", "part"))
        return pd.DataFrame([(team, final, part, pack_keys(keys[a:b]), pack_counts(totals[a:b]))
                             for final, a, b in exchange.bounds(keys << np.uint64(spare if part else 0), shard)],
                            columns=["block", "shard", "part", "keys", "counts"])

    return run


def _pass_on(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
    """The answers to a team, as answers to its blocks."""
    answers = answers.sort_values("shard")
    totals = np.concatenate([unpack_counts(c, n) for c, n in zip(answers["counts"], answers["n"], strict=True)])
    return _told(rows, totals, _added_up(rows)[2], int(answers["vocabulary"].sum()), int(answers["tokens"].sum()))


class BackoffAutomaton:
    """Arcs and failure arcs with log10 weights, from the corpus-wide counts of a block's n-grams.

    A word seen c times of n in training has probability (c - DISCOUNT) / n at
    the root; what the discounts leave is the probability of an unknown word.
    In a context seen c times, a next word seen s times there has probability
    (s + PRIOR * p) / (c + PRIOR), p being its probability in the context
    without its first word, so the probabilities in a state sum to 1.
    """

    def __init__(self, grams: Grams, vocabulary: int, tokens: int):
        counts, self.width = grams.counts, grams.width
        words = counts[:self.width]
        unknown = DISCOUNT * vocabulary / tokens if tokens else 1.0
        chance = np.empty(len(counts))
        chance[:self.width] = np.where(words > 0, (words - DISCOUNT) / max(tokens, 1), unknown)
        for part in map(slice, grams.ends, grams.ends[1:]):  # pairs first
            chance[part] = (counts[part] + PRIOR * chance[grams.shorter[part]]) / (counts[grams.context[part]] + PRIOR)
        inner = grams.ends[-2]  # n-grams of the highest order are arcs but no states
        seen = self.width + np.flatnonzero(counts[self.width:] > 0)
        self.root = np.log10(chance[:self.width])
        # N-grams are numbered by context and word, so the arcs are in order and can be searched.  The last one is never read.
        self.arcs = np.append(grams.context[seen].astype(np.int64) * self.width + grams.word[seen], np.iinfo(np.int64).max)
        self.weight = np.log10(chance[seen])
        self.target = np.where(seen < inner, seen, grams.shorter[seen])
        self.failure = np.log10(PRIOR / (counts[:inner] + PRIOR))
        self.shorter = grams.shorter[:inner]
        self.memory = len(grams.ends) - 1  # words that a state can hold

    def read(self, state: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Read one word from each state: the next states and the log10 probabilities."""
        after, total = word.astype(np.int64), np.zeros(len(word))
        open_, state = np.arange(len(word)), state.copy()
        while len(open_):
            at_root = state == ROOT
            total[open_[at_root]] += self.root[word[at_root]]
            open_, state, word = open_[~at_root], state[~at_root], word[~at_root]
            key = state * self.width + word
            arc = np.searchsorted(self.arcs, key)
            known = self.arcs[arc] == key
            total[open_[known]] += self.weight[arc[known]]
            after[open_[known]] = self.target[arc[known]]
            open_, state, word = open_[~known], state[~known], word[~known]
            total[open_] += self.failure[state]
            state = self.shorter[state].astype(np.int64)
        return after, total

    def score(self, texts: list[np.ndarray], state: int = END) -> np.ndarray:
        """log10 probabilities of texts given as word numbers, each read from a state on.

        Texts are read side by side, one word of each at a time.  A long text is
        cut into stretches; a state holds ``memory`` words at most, so reading as
        many words before a stretch leads to the state in which it begins.
        """
        lengths = np.array([len(t) for t in texts])
        words, first = np.concatenate(texts), np.cumsum(lengths) - lengths
        stretch = max(STRETCH, self.memory)
        parts = -(-lengths // stretch)
        number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)  # of a stretch in its text
        begin = np.repeat(first, parts) + number * stretch
        end = np.minimum(begin + stretch, np.repeat(first + lengths, parts))
        place = np.where(number > 0, begin - self.memory, begin)
        longest_first = np.argsort(place - end, kind="stable")
        begin, end, place, number = (x[longest_first] for x in (begin, end, place, number))
        states, chances = np.where(number > 0, ROOT, state).astype(np.int64), np.zeros(len(words))
        while active := int((place < end).sum()):
            begin, end, place = begin[:active], end[:active], place[:active]
            states, chance = self.read(states[:active], words[place])
            counted = place >= begin
            chances[place[counted]] = chance[counted]
            place = place + 1
        return np.add.reduceat(chances, first)


SCORES = ("doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def _score(order: int, spare: int):
    """Score a block's texts with its part of the automaton."""

    def run(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        names = [c.split()[0] for c in SCORES.split(", ")]
        if block.empty:
            return pd.DataFrame(columns=names)
        block, answers = in_order(block), answers.sort_values(["part", "shard"])
        grams = count_grams(block, order)
        counts = np.empty(len(grams.keys), np.int64)
        counts[np.concatenate([which for _, which in _parts(grams, spare)])] = np.concatenate(
            [unpack_counts(c, n) for c, n in zip(answers["counts"], answers["n"], strict=True)])
        vocabulary, tokens = int(answers["vocabulary"].sum()), int(answers["tokens"].sum())
        scores = []
        for part in replace(grams, counts=counts).slices():
            model, words = BackoffAutomaton(part, vocabulary, tokens), part.counts[:part.width]
            plain = np.log10((words + 1) / (tokens + vocabulary + 1))
            scores += [(len(t), int((words[t] > 0).sum()), tokens, float(plain[t].sum()), s)
                       for t, s in zip(part.texts, model.score(part.texts).tolist(), strict=True)]
        return pd.DataFrame([(key, held, *s) for key, held, s in zip(block["doc_id"], block["held_out"], scores, strict=True)], columns=names)

    return run


def score_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, order: int = ORDER) -> DataFrame:
    """Score every whole text with a model of the rows whose ``held_out`` is false.

    Columns in: doc_id, text, held_out.  Out: n_tokens (words and one end),
    n_known (tokens seen in training), train_tokens, base_score (log10
    probability under add-one word counts) and score (under the automaton).
    ``order`` is the length of the longest n-grams, 2 or more.
    A null text is empty and has its end token only; repeated rows are scored,
    and learned from, as often as they occur.
    """
    if order < 2:
        raise ValueError("the automaton needs at least word pairs")
    blocks, count = in_blocks(docs, "held_out", block_bytes=block_bytes)
    spare = spare_bits(docs, order)
    exchange = Exchange.between(count)
    sent = blocks.groupBy("block").applyInPandas(
        _send(exchange.wide, order, spare), "block int, shard int, part int, keys binary, counts binary")
    answers = exchange.answers(sent, ["shard", "part"], _answer, _merge(exchange, spare), _pass_on, ANSWERS)
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(_score(order, spare), SCORES)
