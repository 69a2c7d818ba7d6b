"""Repair of rejected transaction files: sound rows join the fact, faulty ones are set aside.

A file is rejected whole for a single bad row.  The repair takes the rows of
all files rejected since the last repair again, as if file by file in date
order, but in one job: an id goes to the earliest file that holds one sound
version of it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden.plans import loads as L
from cardwarden.plans.tables import read_inputs
from cardwarden.plans.warehouse import Warehouse
from cardwarden.schemas import FACT_TRANSACTIONS, TRANSACTION, TRANSACTION_COLUMNS, TXN_FEED
from cardwarden.session import fresh_dir
from cardwarden.sources import feeds

CONTENT = [f.name for f in TXN_FEED.fields if f.name != "file_name"]
REPAIRED = T.StructType([*TRANSACTION.fields, T.StructField("file_name", T.StringType())])


def sort_out(rejected: DataFrame, cards: DataFrame, fact: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split raw rows of rejected files into sound ones (typed, one per id) and faulty ones with a ``reason``.

    Equal copies within a file count once.  An id that is stored already, or
    that a file gives different rows for, makes its rows ``duplicate_key``.
    """
    stored = fact.select(F.col("trans_id").alias("_stored")).distinct()
    rows = L.transaction_row_flags(feeds.routed(rejected, feeds.TRANSACTIONS).withColumn("unreadable", L.unreadable()), cards)
    rows = rows.join(stored, rows["transaction_id"] == stored["_stored"], "left")
    reason = F.when(F.col("f_null_key"), "null_key").when(F.col("_stored").isNotNull(), "duplicate_key")
    for name in ("orphan", "domain", "type", "length"):
        reason = reason.when(F.col(f"f_{name}"), name)
    judged = rows.select(*CONTENT, "file_name", "file_date", reason.alias("reason"))
    content = F.struct(*CONTENT)
    versions = judged.where(F.col("reason").isNull()).groupBy("transaction_id", "file_name", "file_date").agg(
        F.min(content).alias("_row"), F.max(content).alias("_other"))
    chosen = versions.where(F.col("_row").eqNullSafe(F.col("_other"))).groupBy("transaction_id").agg(
        F.min_by(F.struct("_row", "file_name", "file_date"), "file_date").alias("_first"))
    sound = L.typed_transactions(chosen.select("_first._row.*", "_first.file_name", "_first.file_date"))
    owner = chosen.select(F.col("transaction_id").alias("_id"), F.col("_first.file_name").alias("_file"))
    taken = judged.join(owner, F.col("transaction_id") == F.col("_id"), "left")
    faulty = taken.where(F.col("reason").isNotNull() | F.col("_file").isNull() | (F.col("_file") != F.col("file_name")))
    return sound.select(*TRANSACTION_COLUMNS, "file_name"), faulty.select(
        *CONTENT, "file_name", F.coalesce("reason", F.lit("duplicate_key")).alias("reason"))


def repair(w: Warehouse, cards: DataFrame) -> DataFrame:
    """Append the sound rows of files rejected since the last repair; returns the rows appended.

    They join the fact between two deliveries, so that the next report looks at
    them.  Faulty rows are kept in ``repair_faults``.  A repeated call, also
    after a stop, appends nothing twice.
    """
    rejected = {v.file_name for files in w.files().values() for v in files if v.feed == feeds.TRANSACTIONS and not v.accepted}
    done = w.store.marks("repair")
    names = sorted(rejected - {name for mark in done.values() for name in mark["files"]})
    if not names:
        return w.spark.createDataFrame([], REPAIRED)
    run = f"{len(w.store.marks('load')):06d}-repair-{len(done) + 1:03d}"
    sound, faulty = sort_out(w.rejected(feeds.TRANSACTIONS).where(F.col("file_name").isin(names)), cards, w.fact())
    w._put(faulty.withColumn("run", F.lit(run)), "repair_faults")
    w._put(sound.withColumn("run", F.lit(run)), "fact_transactions", "trans_id")
    newest = max(v.file_date for files in w.files().values() for v in files if v.file_name in names)
    w._mark(f"repair-{run}", {"runs": [run], "files": names, "stamps": [[FACT_TRANSACTIONS, f"{newest} 00:00:00"]]})
    return w.store.rows("fact_transactions", REPAIRED, [run]).drop("run")


def repair_rejected_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all transaction files, then repair the rejected ones; returns the repaired rows."""
    inputs = read_inputs(spark, folder)
    w = Warehouse(spark, fresh_dir(spark, "repair"))
    w.load({feeds.TRANSACTIONS: inputs.txn_feed}, inputs.cards)
    return repair(w, inputs.cards)
