"""Documents in blocks that exchange sorted 64-bit keys with shards of the key space.

Corpus-wide counts of very many keys (n-grams, passages) are gathered in two
steps.  Each block of documents sends every shard one packed row with the
distinct keys that fall into the shard's range; the shard adds up what all
blocks sent and answers each block with what that block needs.  Work per task
depends on the block size only, and a frequent key costs a block one entry.

With very many blocks, a row from each block to each shard would be too many.
Then blocks send to fewer, wider shards, and teams of blocks merge what they
have for one of these before they split it for the final shards.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 8 << 20
DIRECT_BLOCKS = 256  # more blocks than these send through teams


def in_blocks(docs: DataFrame, *columns: str, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """The documents with a ``block`` column, text as bytes, and the number of blocks."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = max(1, math.ceil(total / block_bytes))
    return docs.select(F.pmod(F.xxhash64("doc_id"), F.lit(count)).cast("int").alias("block"), F.col("doc_id").cast("long"),
                       F.col("text").cast("binary").alias("text"), *columns), count


def in_order(block: pd.DataFrame) -> pd.DataFrame:
    """A block's documents in an order that does not depend on how they arrived."""
    return block.assign(text=block["text"].map(lambda t: t or b"")).sort_values(["doc_id", "text"], ignore_index=True)


def pack_keys(keys: np.ndarray) -> bytes:
    """Sorted keys as differences, byte plane by byte plane, so that compression finds the leading zeros."""
    steps = np.diff(keys, prepend=np.uint64(0)).astype("<u8")
    return np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack_keys(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def pack_counts(counts: np.ndarray) -> bytes:
    """Counts byte plane by byte plane, with no more planes than the largest needs."""
    planes = counts.astype("<u8").view(np.uint8).reshape(-1, 8)
    used = max(1, (int(counts.max(initial=0)).bit_length() + 7) // 8)
    return np.ascontiguousarray(planes[:, :used].T).tobytes()


def unpack_counts(data: bytes, n: int) -> np.ndarray:
    """The ``n`` counts of ``pack_counts``."""
    planes = np.zeros((n, 8), np.uint8)
    if n:
        planes[:, :len(data) // n] = np.frombuffer(data, np.uint8).reshape(-1, n).T
    return planes.view("<i8").ravel()


def shard_bounds(keys: np.ndarray, shards: int, first: int = 0, count: int | None = None) -> list[int]:
    """Where each shard's part of sorted keys begins, and the end; shards divide the key range evenly.

    Keys that all lie in ``count`` shards from ``first`` on need only those shards' bounds.
    """
    starts = np.array([(i << 64) // shards for i in range(first, shards if count is None else first + count)], np.uint64)
    return [*np.searchsorted(keys, starts).tolist(), len(keys)]


@dataclass(frozen=True)
class Exchange:
    """How blocks reach the shards: directly, or through teams.

    ``wide`` is the number of shards that a block sends to, and ``splits`` the
    number of final shards in each.  With n blocks in teams, n ** 1.5 rows are
    exchanged in place of n ** 2, and each task still handles about one block's data.
    """

    wide: int
    splits: int = 1

    @classmethod
    def between(cls, blocks: int) -> Exchange:
        wide = blocks if blocks <= DIRECT_BLOCKS else math.isqrt(blocks - 1) + 1
        return cls(wide, -(-blocks // wide))

    def bounds(self, keys: np.ndarray, shard: int) -> list[tuple[int, int, int]]:
        """The final shards in a wide one, each with the begin and end of its part of the wide shard's sorted keys."""
        first = shard * self.splits
        at = shard_bounds(keys, self.wide * self.splits, first, self.splits)
        return [(first + i, a, b) for i, (a, b) in enumerate(zip(at, at[1:], strict=False))]

    def answers(self, sent: DataFrame, by: list[str], answer: Callable, merge: Callable, pass_on: Callable, schema: str) -> DataFrame:
        """What the shards answer to each block.

        ``sent`` has block, shard and packed keys; ``by`` names what parts the
        keys: shard, and any column beside it.  ``answer`` answers all rows of a
        shard.  ``merge`` turns a team's rows for a wide shard into rows for the
        final ones, with the team's number as block.  ``pass_on`` takes the same
        rows and the answers to them, and answers each block.
        """
        if self.splits == 1:
            return sent.groupBy(*by).applyInPandas(answer, schema)
        teams = sent.withColumn("team", F.floor(F.col("block") / self.wide).cast("int")).groupBy("team", *by)
        told = teams.applyInPandas(merge, sent.schema).groupBy(*by).applyInPandas(answer, schema)
        to_teams = told.withColumn("wide", F.floor(F.col("shard") / self.splits).cast("int")).groupBy(
            "block", *("wide" if c == "shard" else c for c in by))
        return teams.cogroup(to_teams).applyInPandas(pass_on, schema)
