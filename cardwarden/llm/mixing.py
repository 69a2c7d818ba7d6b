"""Mix document sources to target weights by weighted fair queueing.

Every source is a queue of shuffled documents.  A document's virtual finish
time is the running total of its source's words divided by the source's
target, so at time 1 every source has delivered its target.  Documents are
taken in order of finish time until the mix's whole budget is used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.llm.common import SPACES, saved, unused

WEIGHTS = (3, 1, 2)
BUDGET_SHARE = 1.5
MAX_COPIES = 2


def document_sizes(docs: DataFrame) -> DataFrame:
    """doc_id, source and size in words of every document (null text: 0)."""
    # A word ends where white space, or the end of the text, follows other characters.
    squeezed = F.regexp_replace(F.btrim(F.coalesce("text", F.lit("")), F.lit(SPACES)), r"[^\x20\x09-\x0D]+", "w")
    size = F.length(F.translate(squeezed, SPACES, ""))
    return docs.select("doc_id", "source", size.cast("long").alias("size"))


def source_targets(sizes: DataFrame, weights: tuple[int, ...], budget_share: float, max_copies: int) -> DataFrame:
    """One row per source: rank, size and target in words.

    Sources in code-point order (null last) take the weights in turn.  A
    target stops at ``max_copies`` times the source's size and the excess is
    shared again by weight.  With sources in order of size per weight, those
    that stop form a prefix, so one pass settles all targets.  The windows run
    over one row per source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "source_rank", F.row_number().over(by_name))
    sources = sources.withColumn(
        "weight", F.get(F.array(*map(F.lit, weights)), F.pmod(F.col("source_rank") - 1, F.lit(len(weights))))
    ).withColumn("most", F.lit(max_copies) * F.col("source_size"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), "source_rank").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.lit(budget_share) * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0)))
    shared = sources.withColumn("level", level).withColumn("full", F.col("level") * F.col("weight") >= F.col("most"))
    final = F.min(F.when(~F.col("full"), F.struct(F.col("most") / F.col("weight"), "source_rank", "level"))).over(everything)
    return shared.select(
        "source", "source_rank", "source_size",
        F.when(F.col("full"), F.col("most").cast("double")).otherwise(final["level"] * F.col("weight")).alias("target"))


def _finish_times(sizes: DataFrame, targets: DataFrame, buckets: int, seed: int) -> DataFrame:
    """Add ``finish``, the virtual finish time of each document's first copy.

    The running total of a source is taken in two steps, so that a source of
    any size spreads over many tasks: totals of hash buckets, then the
    documents within each bucket.
    """
    shuffled = sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop("source").withColumn(
        "turn", F.xxhash64("doc_id", F.lit(seed))).withColumn("bucket", F.pmod("turn", F.lit(buckets)))
    earlier = Window.partitionBy("source_rank").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = shuffled.groupBy("source_rank", "bucket").agg(F.sum("size").alias("words")).select(
        "source_rank", "bucket", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source_rank", "bucket").orderBy("turn", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    return shuffled.withColumn("so_far", F.sum("size").over(within)).join(offsets, ["source_rank", "bucket"]).select(
        "doc_id", "size", "source_size", "target",
        F.when(F.col("size") > 0, (F.col("offset") + F.col("so_far")) / F.col("target")).alias("finish"))


def _cut(copies: DataFrame, budget: float, slots: int):
    """The first copy in finish order that no longer fits the budget, or None.

    Slots of finish time are summed first; only the slot in which the budget
    ends is sorted.
    """
    copies = copies.withColumn("slot", F.least(F.floor(F.col("finish") * slots), F.lit(2 * slots)))
    before = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slot = copies.groupBy("slot").agg(F.sum("size").alias("words")).withColumn(
        "before", F.coalesce(F.sum("words").over(before), F.lit(0))).where(
        F.col("before") + F.col("words") > budget).orderBy("slot").first()
    if slot is None:
        return None
    so_far = Window.orderBy("finish", "copy", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    return copies.where(F.col("slot") == slot["slot"]).withColumn("so_far", F.sum("size").over(so_far)).where(
        F.col("so_far") + slot["before"] > budget).orderBy("finish", "copy", "doc_id").first()


def weighted_mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget_share: float = BUDGET_SHARE,
                 max_copies: int = MAX_COPIES, seed: int = 17) -> DataFrame:
    """What a mix takes of each document: one row per input row.

    Columns: doc_id, size (words), source_size, target (the source's), and
    ``taken_at``, the virtual finish times of the copies the mix takes (empty:
    the document is left out).  The order depends on ids and the seed only, so
    reruns agree.  A null source is a source of its own; null and empty texts
    have size 0 and are never taken; an empty table gives an empty result.
    """
    sizes = saved(document_sizes(docs), "mix-sizes")
    n, total = sizes.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    buckets = max(1, math.isqrt(n))
    targets = saved(source_targets(sizes, weights, budget_share, max_copies), "mix-targets")
    timed = saved(_finish_times(sizes, targets, buckets, seed), "mix-times")
    lap = F.col("source_size") / F.col("target")
    copies = timed.where(F.col("finish").isNotNull()).select(
        "doc_id", "size", F.posexplode(F.array(*[F.col("finish") + i * lap for i in range(max_copies)])).alias("copy", "finish"))
    cut = _cut(copies, budget_share * total, buckets)
    times = F.array(*[F.struct((F.col("finish") + i * lap).alias("finish"), F.lit(i).alias("copy"), F.col("doc_id"))
                      for i in range(max_copies)])
    end = F.struct(F.lit(cut["finish"]), F.lit(cut["copy"]), F.lit(cut["doc_id"]).cast("long")) if cut else None
    taken = F.filter(times, lambda x: x["finish"].isNotNull() & ((x < end) if cut else F.lit(True)))
    return timed.select("doc_id", "size", "source_size", "target", F.transform(taken, lambda x: x["finish"]).alias("taken_at"))


def mixture(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: the documents' rows, repeated as often as the mix takes them, in mix order.

    Rows that share a doc_id share its number of copies.
    """
    key, at = unused(docs, "taken_id"), unused(docs, "taken_at")
    taken = weighted_mix(docs, **options).where(F.size("taken_at") > 0).dropDuplicates(["doc_id"]).select(
        F.col("doc_id").alias(key), F.explode("taken_at").alias(at))
    return docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key))).orderBy(at, key).select(*docs.columns)
