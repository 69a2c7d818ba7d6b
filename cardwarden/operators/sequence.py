"""Ordered neighbours within a key, safe against hot keys.

The fraud rules look at each transaction together with the previous (or
next) transactions of the same card or passport.  A plain
``Window.partitionBy(key)`` sends every row of one key to one task, and one
corporate card can carry a large share of all rows.  This operator keeps
the window semantics exactly but splits hot keys:

1. A per-key count (partially aggregated on the map side) finds keys with
   more rows than half an average shuffle partition.  There are at most
   ``2 * P`` such keys for ``P`` shuffle partitions, so their statistics are
   collected and broadcast with a proven size bound.
2. Rows of a hot key are cut into chunks at approximate percentiles of the
   first order column (a timestamp, nulls last in their own final chunk), so
   that stray dates and bursts still give even chunks; rows of other keys
   stay in chunk 0.  A single window partitioned by
   ``(key, chunk)`` then computes in-chunk lags.
3. The last ``depth`` rows of every hot chunk form a small context table
   (bounded by the number of chunks), which supplies the predecessors of a
   chunk's first rows from earlier chunks.  It is computed from the hot rows
   only and joined back as a broadcast.

All steps are DataFrame operations; nothing row-level runs in Python.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden.functions.columns import seconds_between


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def _order(cols: Sequence[str], descending: bool) -> list[Column]:
    if descending:
        return [F.col(c).desc_nulls_first() for c in cols]
    return [F.col(c).asc_nulls_last() for c in cols]


def _shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


# Rows of one key or chunk group that a task sorts at a time, at most about.
ROWS_PER_TASK = 1_000_000


def enough_tasks(df: DataFrame, rows: int) -> int:
    """How many tasks to deal ``rows`` out to, so that a task's memory does not grow with the input."""
    return max(_shuffle_partitions(df), -(-rows // ROWS_PER_TASK))


def plain_previous(
    df: DataFrame, key: str, order: Sequence[str], columns: Sequence[str], depth: int, descending: bool = False
) -> DataFrame:
    """Reference form: one window per key.  Exact, but a hot key lands in one task."""
    w = Window.partitionBy(key).orderBy(*_order(order, descending))
    out = df
    for k in range(1, depth + 1):
        for c in columns:
            out = out.withColumn(f"prev_{c}_{k}", F.lag(c, k).over(w))
    return out


def key_counts(df: DataFrame, key: str) -> DataFrame:
    """Per-key row count ``(_hk, _n)``, partially aggregated."""
    return df.groupBy(F.col(key).alias("_hk")).agg(F.count(F.lit(1)).alias("_n"))


def chunk_plan(counts: DataFrame, rows: DataFrame, key: str, time_col: str, partitions: int) -> DataFrame:
    """Chunking plan for the keys of ``rows`` too large for one task, from their :func:`key_counts`.

    A key is hot when it holds more than ``total / (2 * partitions)`` rows.
    There are at most ``2 * partitions`` hot keys with as many boundaries
    each, so the plan is collected and returned as a small local DataFrame
    ``(_hk, _bounds)``: ascending seconds at which chunks begin.  The
    boundaries come from a partially aggregated sketch over the hot rows and
    only steer balance: any plan gives the same, exact result.
    """
    spark, key_type = rows.sparkSession, rows.schema[key].dataType
    schema = T.StructType([T.StructField("_hk", key_type), T.StructField("_bounds", T.ArrayType(T.LongType()))])
    # Every hot key is among the 2 * partitions largest, so one job returns
    # those candidates and the total (the shared aggregation is reused).
    top = counts.orderBy(F.col("_n").desc()).limit(2 * partitions).withColumn("_is_total", F.lit(False))
    total_row = counts.agg(F.sum("_n").alias("_n")).select(
        F.lit(None).cast(key_type).alias("_hk"), "_n", F.lit(True).alias("_is_total"))
    got = top.unionByName(total_row).collect()
    total = next((r["_n"] for r in got if r["_is_total"]), 0) or 0
    target = max(1, total // (2 * partitions))
    hot = {r["_hk"]: math.ceil(r["_n"] / target) for r in got if not r["_is_total"] and r["_n"] > target}
    if not hot:
        return spark.createDataFrame([], schema)
    most = max(hot.values())
    secs = seconds_between(_epoch(), F.col(time_col))
    marks = F.percentile_approx(secs, [i / most for i in range(1, most)], 100 * most)
    bounds = rows.where(_is_one_of(key, list(hot))).groupBy(F.col(key).alias("_hk")).agg(marks.alias("_bounds")).collect()
    return spark.createDataFrame([(r["_hk"], sorted(set(r["_bounds"] or []))) for r in bounds], schema)


def _is_one_of(key: str, values: list) -> Column:
    """Null-safe membership of a column in a short list."""
    listed = [v for v in values if v is not None]
    found = F.coalesce(F.col(key).isin(listed), F.lit(False)) if listed else F.lit(False)
    return found if len(listed) == len(values) else found | F.col(key).isNull()


def hot_key_chunks(df: DataFrame, key: str, time_col: str, partitions: int | None = None) -> DataFrame:
    """Chunking plan computed from ``df`` itself (a count of all rows, then a sketch over the hot ones)."""
    return chunk_plan(key_counts(df, key), df, key, time_col, partitions or _shuffle_partitions(df))


def in_chunks(df: DataFrame, key: str, time_col: str, chunks: DataFrame, descending: bool = False) -> DataFrame:
    """Adds ``_chunk``: numbers that follow the row order within a hot key, 0 for all rows of other keys."""
    secs = seconds_between(_epoch(), F.col(time_col))
    plan = F.broadcast(chunks)
    tagged = df.join(plan, df[key].eqNullSafe(plan["_hk"]), "left")
    # Ascending time, nulls in a last chunk.
    begun = F.size(F.filter("_bounds", lambda start: start <= secs))
    chunk_asc = F.when(secs.isNull(), F.size("_bounds") + F.lit(2)).otherwise(begun + F.lit(1))
    chunk = F.when(F.col("_bounds").isNull(), F.lit(0)).otherwise(
        (F.size("_bounds") + F.lit(3) - chunk_asc) if descending else chunk_asc
    )
    return tagged.withColumn("_chunk", chunk.cast("bigint")).drop("_hk", "_bounds")


def running_totals(df: DataFrame, key: str, order: Sequence[str], value: str, total_type: str) -> DataFrame:
    """Adds ``line`` (1, 2, 3 and so on) and ``total`` (of ``value`` up to the row) within each key.

    Rows are ordered by ``order``, nulls last; ``order[0]`` must be a timestamp.
    Hot keys are cut into chunks of it: each chunk counts and adds up its own
    rows, and then what all earlier chunks came to.
    """
    tagged = in_chunks(df, key, order[0], hot_key_chunks(df, key, order[0]))
    w = Window.partitionBy(key, "_chunk").orderBy(*_order(order, False)).rowsBetween(Window.unboundedPreceding, 0)
    own = tagged.repartition(key, "_chunk").withColumns({"_line": F.count(F.lit(1)).over(w), "_total": F.sum(value).over(w)})
    # Only hot keys have chunks beyond 0; their number is bounded by the plan.
    earlier = Window.partitionBy("_key").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = tagged.where("_chunk > 0").groupBy(F.col(key).alias("_key"), "_chunk").agg(F.count(F.lit(1)).alias("_n"), F.sum(value).alias("_sum")).select(
        "_key", F.col("_chunk").alias("_at"), F.sum("_n").over(earlier).alias("_lines_before"), F.sum("_sum").over(earlier).alias("_before"))
    joined = own.join(F.broadcast(before), own[key].eqNullSafe(before["_key"]) & (F.col("_chunk") == F.col("_at")), "left")
    return joined.withColumns({
        "line": F.col("_line") + F.coalesce("_lines_before", F.lit(0)),
        "total": (F.col("_total") + F.coalesce("_before", F.lit(0))).cast(total_type),
    }).drop("_chunk", "_line", "_total", "_key", "_at", "_lines_before", "_before")


def previous_rows(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    columns: Sequence[str],
    depth: int,
    descending: bool = False,
    chunks: DataFrame | None = None,
    tasks: int | None = None,
    made: dict[str, Column] | None = None,
) -> DataFrame:
    """Attach ``prev_{c}_{k}``: column ``c`` of the k-th previous row of the same key.

    Rows are ordered by ``order`` ascending with nulls last (or the exact
    reverse when ``descending``), so with ``descending=True`` the "previous"
    rows are the next ones in the ascending order.  ``order[0]`` must be a
    timestamp; it drives the chunking of hot keys.  ``chunks`` may pass a
    precomputed :func:`hot_key_chunks` plan, and ``tasks`` the number of tasks
    to deal the rows out to (see :func:`enough_tasks`).  ``made`` columns are
    computed after rows have moved between tasks, so that values which they
    repeat travel once; ``columns`` may name them.
    """
    made = made or {}
    if chunks is None:
        chunks = hot_key_chunks(df, key, order[0])
    # The plan is a small local table (at most 2 * P rows).
    hot = [r["_hk"] for r in chunks.select("_hk").collect()]
    if not hot:
        dealt = df.repartition(tasks, key) if tasks else df.repartition(key) if made else df
        return plain_previous(dealt.withColumns(made), key, order, columns, depth, descending)
    is_hot = _is_one_of(key, hot)
    tagged = in_chunks(df, key, order[0], chunks, descending)

    # An explicit exchange on (key, chunk): reusing an upstream partitioning
    # on the key alone would put a hot key back into a single task.
    w = Window.partitionBy(key, "_chunk").orderBy(*_order(order, descending))
    lags = {}
    for k in range(1, depth + 1):
        for c in columns:
            lags[f"_lag_{c}_{k}"] = F.lag(c, k).over(w)
    dealt = tagged.repartition(tasks, key, "_chunk") if tasks else tagged.repartition(key, "_chunk")
    windowed = dealt.withColumns(made).withColumns({"_pos": F.row_number().over(w), **lags})

    # Context: the last `depth` rows before each hot chunk, from earlier chunks.
    # Only rows of hot keys are shuffled here (the filter applies before the
    # exchange); the tails are at most `depth` rows per chunk.
    w_rev = Window.partitionBy(key, "_chunk").orderBy(*_order(order, not descending))
    tails = (
        tagged.where(is_hot & (F.col("_chunk") > 0))
        .repartition(key, "_chunk")
        .withColumns(made)
        .withColumn("_rpos", F.row_number().over(w_rev))
        .where(F.col("_rpos") <= depth)
        .select(F.col(key).alias("_ck"), "_chunk", "_rpos", *columns)
    )
    # Ordered by chunk and then oldest tail row first, the j-th row before a
    # chunk's first tail row is that chunk's j-th predecessor.
    wt = Window.partitionBy("_ck").orderBy("_chunk", F.col("_rpos").desc())
    ctx_wide = (
        tails.withColumns(
            {
                "_first": F.coalesce(F.lag("_chunk", 1).over(wt) != F.col("_chunk"), F.lit(True)),
                **{f"_ctx_{c}_{j}": F.lag(c, j).over(wt) for j in range(1, depth + 1) for c in columns},
            }
        )
        .where(F.col("_first"))
        .select("_ck", F.col("_chunk").alias("_cchunk"),
                *[f"_ctx_{c}_{j}" for j in range(1, depth + 1) for c in columns])
    )

    # Bounded by the number of hot chunks (at most about 4 * P rows).
    joined = windowed.join(
        F.broadcast(ctx_wide),
        windowed[key].eqNullSafe(ctx_wide["_ck"]) & (windowed["_chunk"] == ctx_wide["_cchunk"]),
        "left",
    )
    outs = {}
    for k in range(1, depth + 1):
        for c in columns:
            from_ctx = None
            for pos in range(1, k + 1):
                pick = F.col(f"_ctx_{c}_{k - pos + 1}")
                from_ctx = F.when(F.col("_pos") == pos, pick) if from_ctx is None else from_ctx.when(
                    F.col("_pos") == pos, pick
                )
            outs[f"prev_{c}_{k}"] = F.when(F.col("_pos") > k, F.col(f"_lag_{c}_{k}")).otherwise(from_ctx)
    result = joined.withColumns(outs)
    drop = ["_chunk", "_pos", "_ck", "_cchunk"] + list(lags) + [
        f"_ctx_{c}_{j}" for j in range(1, depth + 1) for c in columns
    ]
    return result.drop(*drop)
