"""Pack tokenized documents into training sequences of fixed length.

Documents are tokenized and cut into pieces where they lie; only the pieces'
lengths travel to the packing tasks.  Each task packs its share by bounded
online best fit.
"""

from __future__ import annotations

import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwarden.llm.common import saved

SEQUENCE_TOKENS = 4096
END_ID = 1
OPEN_BINS = 4096
PIECES_PER_TASK = 16_384
CACHED_WORDS = 1_000_000
TOKENIZER_FILE = "word_bpe_49k.json"
# White space to Python, but not to tokenizers, which give these characters ids.
SEPARATORS = "\x1c\x1d\x1e\x1f"
WORD = re.compile(rf"(?:\S|[{SEPARATORS}])+")

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def word_encoder(path: str) -> Callable[[str], bytes]:
    """A function from a text to its token ids as little-endian unsigned 32-bit integers.

    For tokenizers whose tokens never span white space: every distinct word is
    encoded once and then looked up.  The cache starts anew when it is full.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    tokenizer, cache = Tokenizer.from_file(path), {}
    to_bytes, letters = ByteLevel(add_prefix_space=False, use_regex=False), {}

    def is_plain(word: str) -> bool:
        """Whether normalising changes no more than the case of the word's letters."""
        return word.isalpha() and (word.isascii() or (len(word.lower()) == len(word) and unicodedata.is_normalized("NFC", word)))

    def plain_ids(word: str) -> list[int]:
        """The ids of a plain word straight from the vocabulary, which is several times faster."""
        for c in set(word) - letters.keys():
            letters[c] = to_bytes.pre_tokenize_str(c.lower())[0][0]
        return [t.id for t in tokenizer.model.tokenize("".join(map(letters.__getitem__, word)))]

    def learn(new: list[str]) -> None:
        if len(cache) > CACHED_WORDS:
            cache.clear()
        # A full stop or comma after a plain word is a token of its own. After other words it
        # can join the word's last characters, such as an accent that lower-casing splits off.
        stopped = {w for w in new if w[-1] in ".," and is_plain(w[:-1])}
        missing = [w for w in {*(set(new) - stopped), *(w[:-1] for w in stopped), ".", ","} if w not in cache]
        slow = []
        for w in missing:
            if is_plain(w):
                cache[w] = array("I", plain_ids(w)).tobytes()
            else:
                slow.append(w)
        for w, e in zip(slow, tokenizer.encode_batch_fast(slow, add_special_tokens=False), strict=True):
            cache[w] = array("I", e.ids).tobytes()
        for w in stopped:
            cache[w] = cache[w[:-1]] + cache[w[-1]]

    def encode(text: str) -> bytes:
        parts = WORD.findall(text) if any(c in text for c in SEPARATORS) else text.split()
        if new := [w for w in set(parts) if w not in cache]:
            learn(new)
            if not all(w in cache for w in parts):  # the cache was emptied
                learn(list(set(parts)))
        return b"".join(map(cache.__getitem__, parts))

    return encode


def pieces(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of every document: token ids and one end id, cut every ``size`` tokens."""
    end = np.array([END_ID], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = word_encoder(tokenizer)
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + end
                for i, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((key.as_py(), i, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, PIECES)


def best_fit(lengths: list[int], size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> tuple[list[int], list[int]]:
    """Bin number and offset of every length, packed in the given order.

    Open bins are filed by free space; bit f of ``free`` tells whether a bin
    with f free places is open, so the tightest fit is the lowest set bit from
    the length up.  Beyond ``open_bins`` open bins the fullest closes.
    """
    filed: list[list[int]] = [[] for _ in range(size + 1)]
    free = n_open = n_bins = 0
    bins, offsets = [], []
    for length in lengths:
        fitting = free >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            chosen = filed[space].pop()
            if not filed[space]:
                free ^= 1 << space
            n_open -= 1
        else:
            space, chosen, n_bins = size, n_bins, n_bins + 1
        bins.append(chosen)
        offsets.append(size - space)
        if rest := space - length:
            filed[rest].append(chosen)
            free |= 1 << rest
            n_open += 1
            if n_open > open_bins:
                fullest = (free & -free).bit_length() - 1
                filed[fullest].pop()
                if not filed[fullest]:
                    free ^= 1 << fullest
                n_open -= 1
    return bins, offsets


def pack(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, open_bins: int = OPEN_BINS) -> DataFrame:
    """Pack all documents: the pieces with sequence_id and offset.

    Longer pieces come first within a task.  A null or empty text is one end
    id.  Repeated rows are packed as often as they occur.  Sequence ids are
    unique but not consecutive.
    """
    cut = saved(pieces(docs, tokenizer, size), "pieces")
    shares = -(-cut.count() // PIECES_PER_TASK) or 1

    def run(share: pd.DataFrame) -> pd.DataFrame:
        share = share.sort_values(["length", "doc_id", "piece"], ascending=[False, True, True])
        bins, offsets = best_fit(share["length"].tolist(), size, open_bins)
        return share.assign(sequence_id=share["share"] * (1 << 32) + np.array(bins, np.int64), offset=offsets).drop(columns="share")

    dealt = cut.withColumn("share", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(shares)))
    return dealt.groupBy("share").applyInPandas(run, f"{PIECES}, sequence_id long, offset long")
