"""Approximate nearest neighbours by cosine with an inverted multi-index.

Each half of a normalised vector is quantised by its own centroids, so a pair
of centroids names one of centroids**2 cells.  A query visits cells in order
of the summed distance of its halves until it has seen enough entries, and
the entries found are ranked by their exact cosine.  Entries lie in blocks by
cell and queries in blocks by the cell they fall into, so a query meets only
the blocks that hold cells it visits, and is compared with those cells alone.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.common import saved

NEIGHBOURS = 5
CENTROIDS = 32
TRAINING_VECTORS = 8192
PROBED_SHARE = 0.55
ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096


def usable_vectors(vectors: DataFrame, key: str, value: str) -> DataFrame:
    """Rows (vec_id, vector as doubles) that have a direction: finite components, not all zero.

    Rows without an id, and vectors shorter or longer than most, take no part.
    Repeated rows count once, so that later limits on rows are limits on ids.
    """
    v = F.col("vector")
    rows = vectors.select(F.col(key).cast("long").alias("vec_id"), F.col(value).cast("array<double>").alias("vector")).where(
        F.col("vec_id").isNotNull() & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0))
    rows = saved(rows.distinct(), "vectors")
    size = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("vector") == (size["n"] if size else 0))


def _matrix(column: pa.Array, unit: bool = True) -> np.ndarray:
    """Vectors of one Arrow column as rows, scaled to length 1."""
    rows = np.asarray(column.flatten(), np.float64).reshape(len(column), -1)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True) if unit else rows


def _distances(half: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (half ** 2).sum(1)[:, None] - 2 * half @ centroids.T + (centroids ** 2).sum(1)


def learn_centroids(sample: np.ndarray, count: int, rounds: int = 15) -> np.ndarray:
    """Centroids of sample rows by k-means; starts from evenly spaced rows."""
    centroids = sample[np.linspace(0, len(sample) - 1, min(count, len(sample))).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(sample, centroids).argmin(1)
        for i in np.unique(nearest):
            centroids[i] = sample[nearest == i].mean(0)
    return centroids


def visit_cells(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: int) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until they hold ``enough`` entries.

    A heap holds the frontier of the sorted distance grid: a pair enters when
    the pair before it in its row has been taken.
    """
    rows, columns = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, seen = [(first[rows[0]] + second[columns[0]], 0, 0)], [], 0
    while heap and seen < enough:
        _, i, j = heapq.heappop(heap)
        cells.append(int(rows[i] * len(second) + columns[j]))
        seen += int(sizes[cells[-1]])
        if j + 1 < len(columns):
            heapq.heappush(heap, (first[rows[i]] + second[columns[j + 1]], i, j + 1))
        if j == 0 and i + 1 < len(rows):
            heapq.heappush(heap, (first[rows[i + 1]] + second[columns[0]], i + 1, 0))
    return cells


def deal_cells(sizes: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """First block and number of blocks of each cell, for blocks of about ``rows`` rows.

    Small cells share a block with the cells next to them; a cell of more rows has several blocks to itself.
    """
    first, parts = np.zeros(len(sizes), int), np.maximum(1, -(-sizes // rows))
    block = filled = 0
    for cell, size in enumerate(sizes.tolist()):
        if filled and filled + size > rows:
            block, filled = block + 1, 0
        first[cell], filled = block, filled + size
        if parts[cell] > 1:
            block, filled = block + int(parts[cell]), 0
    return first, parts


def _in_blocks(rows: DataFrame, key: str, block: str, sizes: np.ndarray, limit: int) -> DataFrame:
    """Rows with the block that their cell is dealt to; a cell's blocks share its rows by a hash of the key."""
    first, parts = deal_cells(sizes, limit)
    places = rows.sparkSession.createDataFrame([(c, int(f), int(p)) for c, (f, p) in enumerate(zip(first, parts, strict=True))],
                                               "cell int, first int, parts int")
    # One row per cell, so the broadcast has a fixed size.
    return rows.join(F.broadcast(places), "cell").withColumn(
        block, (F.col("first") + F.pmod(F.xxhash64(key), F.col("parts"))).cast("int")).drop("first", "parts")


def _cell_sizes(rows: DataFrame, cells: int) -> np.ndarray:
    sizes = np.zeros(cells, int)
    for r in rows.groupBy("cell").count().collect():
        sizes[r["cell"]] = r["count"]
    return sizes


def _nearest(entries: pd.DataFrame, queries: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k nearest entries of each query in its cells, within one block of entries."""
    if entries.empty or queries.empty:
        return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
    entries = entries.sort_values(["cell", "vec_id"])
    ids, (held, begin) = entries["vec_id"].to_numpy(), np.unique(entries["cell"], return_index=True)
    raw, asked = np.stack(entries["vector"]), np.stack(queries["vector"])
    norms, asked_norms = np.sqrt((raw * raw).sum(1)), np.sqrt((asked * asked).sum(1))
    unit, asked_unit = raw / norms[:, None], asked / asked_norms[:, None]
    visits = np.stack([np.isin(held, cells) for cells in queries["cells"]])
    query_ids, found = queries["query_id"].to_numpy(), []
    for at in range(0, len(queries), 256):
        rough = np.full((len(asked_unit[at:at + 256]), len(ids)), -np.inf)
        for cell, (a, b) in enumerate(zip(begin, [*begin[1:], len(ids)], strict=True)):
            visitors = np.flatnonzero(visits[at:at + 256, cell])
            rough[visitors, a:b] = asked_unit[at + visitors] @ unit[a:b].T
        rough[query_ids[at:at + 256, None] == ids[None, :]] = -np.inf
        least = np.partition(rough, max(0, len(ids) - k), axis=1)[:, max(0, len(ids) - k)]
        # A little slack, so that rounding in the matrix product drops no tie.
        q, e = np.nonzero((rough >= least[:, None] - 1e-9) & np.isfinite(rough))
        score = (asked[at + q] * raw[e]).sum(1) / (asked_norms[at + q] * norms[e])
        order = np.lexsort((ids[e], -score, q))
        q, e, score = q[order], e[order], score[order]
        place = np.arange(len(q)) - np.searchsorted(q, q)
        found.append(pd.DataFrame({"query_id": query_ids[at + q], "vec_id": ids[e], "score": score})[place < k])
    return pd.concat(found, ignore_index=True)


def nearest_neighbours(vectors: DataFrame, queries, k: int = NEIGHBOURS, key: str = "vec_id", value: str = "embedding",
                       centroids: int = CENTROIDS, probed_share: float = PROBED_SHARE) -> DataFrame:
    """query_id, rank (from 1), vec_id and score (cosine) of the k nearest rows found for each query.

    ``queries`` is a condition on ``vec_id`` that selects the query rows; every
    row but the query's own is a candidate.  Ties go to the smaller id.  Each
    query sees at least ``probed_share`` of the distinct entries, so a small
    table is searched in full.  The centroids are learned from at most
    TRAINING_VECTORS rows; every row is indexed.  Of exactly equal vectors only
    the k + 1 smallest ids can be among anyone's k nearest, so only they are
    entries.  Vectors that are null, zero or not finite take no part.
    """
    usable = usable_vectors(vectors, key, value)
    same = Window.partitionBy("vector").orderBy("vec_id")
    entries = usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= k + 1).drop("copy")
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_VECTORS).toArrow()["vector"].combine_chunks()
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    unit = _matrix(sample)
    middle = unit.shape[1] // 2 or 1
    first, second = (learn_centroids(half, centroids) for half in (unit[:, :middle], unit[:, middle:]))

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                cell = _distances(rows[:, :middle], first).argmin(1) * len(second) + _distances(rows[:, middle:], second).argmin(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell, pa.int32())], ["vec_id", "vector", "cell"])

    index = saved(entries.mapInArrow(assign, "vec_id long, vector array<double>, cell int"), "vector-index")
    sizes = _cell_sizes(index, len(first) * len(second))
    first_block, parts = deal_cells(sizes, ROWS_PER_BLOCK)
    enough = max(int(np.ceil(probed_share * sizes.sum())), 20 * k)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch.column("vector"))
                a, b = _distances(rows[:, :middle], first), _distances(rows[:, middle:], second)
                cells = [[c for c in visit_cells(x, y, sizes, enough) if sizes[c]] for x, y in zip(a, b, strict=True)]
                blocks = [sorted({int(first_block[c]) + i for c in visited for i in range(parts[c])}) for visited in cells]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array([c[0] for c in cells], pa.int32()), *(pa.array(x, pa.list_(pa.int32())) for x in (cells, blocks))],
                    ["query_id", "vector", "cell", "cells", "blocks"])

    asked = usable.where(queries).select(F.col("vec_id").alias("query_id"), "vector")
    probes = saved(asked.mapInArrow(probe, "query_id long, vector array<double>, cell int, cells array<int>, blocks array<int>"), "vector-probes")
    wanted = _in_blocks(probes, "query_id", "query_block", _cell_sizes(probes, len(sizes)), QUERIES_PER_BLOCK).withColumn(
        "block", F.explode("blocks")).drop("blocks", "cell")
    meetings = wanted.select("block", F.col("query_block").alias("met_by")).distinct()
    dealt = _in_blocks(index, "vec_id", "block", sizes, ROWS_PER_BLOCK).join(meetings, "block")
    found = dealt.groupBy("block", "met_by").cogroup(wanted.groupBy("block", "query_block")).applyInPandas(
        lambda e, q: _nearest(e, q, k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
