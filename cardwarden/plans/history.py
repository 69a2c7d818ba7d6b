"""Jobs over the replayed terminal history and the loaded facts.

Each job takes ``(spark, folder)`` with the input tables in ``folder`` and
replays the routed files in date order (see :mod:`cardwarden.plans.loads`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.functions.columns import ntz_literal
from cardwarden.operators.owners import current_rows
from cardwarden.plans import loads as L
from cardwarden.plans.tables import Inputs, read_inputs
from cardwarden.plans.warehouse import Warehouse
from cardwarden.schemas import SENTINEL, TERMINAL_ATTRS
from cardwarden.session import fresh_dir
from cardwarden.sources import feeds


def _loaded(spark: SparkSession, inputs: Inputs, feed: str) -> Warehouse:
    """A new warehouse with the files of one feed loaded and its freshness table written."""
    w = Warehouse(spark, fresh_dir(spark, "loads"))
    w.load({feed: inputs.of(feed)}, inputs.cards)
    w.write_freshness_table()
    return w


def load_transaction_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every transaction file into a stored fact table; returns the table."""
    return _loaded(spark, read_inputs(spark, folder), feeds.TRANSACTIONS).fact()


def load_blacklist_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load every blacklist file into a stored table of passports; returns the table."""
    return _loaded(spark, read_inputs(spark, folder), feeds.BLACKLIST).blacklist()


def load_terminal_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load every terminal snapshot into a stored history; returns the history."""
    return _loaded(spark, read_inputs(spark, folder), feeds.TERMINALS).terminal_history()


def _history(spark: SparkSession, folder: str) -> DataFrame:
    return L.replay_terminal_snapshots(read_inputs(spark, folder).terminal_snapshots).history


def load_terminal_snapshots_null_safe(spark: SparkSession, folder: str) -> DataFrame:
    return L.replay_terminal_snapshots(read_inputs(spark, folder).terminal_snapshots, null_safe=True).history


def current_terminals(spark: SparkSession, folder: str) -> DataFrame:
    hist = _history(spark, folder)
    return current_rows(hist).select("terminal_id", *TERMINAL_ATTRS, "effective_from")


def terminals_as_of_ts(history: DataFrame, ts: dt.datetime) -> DataFrame:
    """Undeleted versions whose interval contains ``ts`` (both ends inclusive)."""
    at = ntz_literal(ts)
    return history.where((F.col("deleted_flg") == 0) & at.between(F.col("effective_from"), F.col("effective_to")))


def default_as_of(snapshot_dates: list[dt.date]) -> dt.datetime:
    """Noon of the middle applied snapshot: a moment inside the replayed period."""
    d = sorted(snapshot_dates)[len(snapshot_dates) // 2]
    return dt.datetime(d.year, d.month, d.day, 12, 0, 0)


def terminals_as_of(spark: SparkSession, folder: str, ts: dt.datetime | None = None) -> DataFrame:
    rep = L.replay_terminal_snapshots(read_inputs(spark, folder).terminal_snapshots)
    at = ts or default_as_of(rep.dates)
    return terminals_as_of_ts(rep.history, at).select("terminal_id", *TERMINAL_ATTRS, "effective_from", "effective_to")


def snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Per valid snapshot after the first: ids new, deleted or updated against the state before."""
    rep = L.replay_terminal_snapshots(read_inputs(spark, folder).terminal_snapshots)
    if not rep.dates:
        return rep.changes.select("snapshot_date", "terminal_id", "change", *TERMINAL_ATTRS).limit(0)
    first = rep.dates[0]
    ch = rep.changes.where(F.col("snapshot_date") > F.lit(first))
    return ch.select(
        "snapshot_date",
        "terminal_id",
        F.when(F.col("change") == "returned", F.lit("new")).otherwise(F.col("change")).alias("change"),
        *TERMINAL_ATTRS,
    )


def terminal_change_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per applied snapshot: rows listed, and ids new, returned, deleted and updated."""
    inp = read_inputs(spark, folder)
    rep = L.replay_terminal_snapshots(inp.terminal_snapshots)
    applied = spark.createDataFrame(
        [(v.file_name, v.file_date) for v in rep.verdicts if v.accepted], "file_name string, snapshot_date date"
    )
    listed = (
        feeds.routed(inp.terminal_snapshots, feeds.TERMINALS)
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("listed"))
        .join(F.broadcast(applied), "file_name")
        .select("snapshot_date", "listed")
    )
    counts = rep.changes.groupBy("snapshot_date").agg(
        F.sum(F.col("change").isin("new", "returned").cast("int")).alias("new"),
        F.sum((F.col("change") == "returned").cast("int")).alias("returned"),
        F.sum((F.col("change") == "deleted").cast("int")).alias("deleted"),
        F.sum((F.col("change") == "updated").cast("int")).alias("updated"),
    )
    out = listed.join(counts, "snapshot_date", "left")
    return out.select(
        "snapshot_date",
        F.col("listed").cast("bigint"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("new", "returned", "deleted", "updated")],
    )


def terminal_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Each change of city between consecutive undeleted versions of a terminal.

    A terminal has at most one version per applied snapshot, so each window
    partition is bounded by the number of snapshot files.
    """
    hist = _history(spark, folder).where(F.col("deleted_flg") == 0)
    w = Window.partitionBy("terminal_id").orderBy("effective_from")
    seq = hist.withColumn("from_city", F.lag("terminal_city").over(w))
    moved = seq.where(F.col("from_city") != F.col("terminal_city"))
    return moved.select(
        "terminal_id", F.col("effective_from").alias("moved_at"), "from_city", F.col("terminal_city").alias("to_city")
    )


def turnover(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Number and amount of operations per day, place, terminal type, operation and result.

    Each transaction counts at the place its terminal had at that time; the
    place is null where no version of the terminal covers it.
    """
    placed = fact.join(history, (fact["terminal"] == history["terminal_id"]) & fact["trans_date"].between(
        history["effective_from"], history["effective_to"]), "left")
    return placed.groupBy(
        F.to_date("trans_date").alias("day"), "terminal_city", "terminal_type", "oper_type", "oper_result").agg(
        F.count("*").alias("transactions"), F.sum("amt").cast("decimal(26,2)").alias("amount"),
        F.count_distinct("card_num").alias("cards"))


def turnover_by_city_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily turnover over all loaded transactions."""
    inp = read_inputs(spark, folder)
    fact, _ = L.load_transaction_files(inp.txn_feed, inp.cards)
    return turnover(fact, L.replay_terminal_snapshots(inp.terminal_snapshots).history)


def history_violations(history: DataFrame) -> DataFrame:
    """Terminals whose versions break a type-2 law, one row per (terminal, law)."""
    sentinel = ntz_literal(SENTINEL)
    is_open = F.col("effective_to") == sentinel
    per_id = history.groupBy("terminal_id").agg(
        F.sum(is_open.cast("int")).alias("_open"),
        F.sum((F.col("effective_to") < F.col("effective_from")).cast("int")).alias("_inv"),
        F.max((is_open & (F.col("deleted_flg") == 1)).cast("int")).alias("_open_tomb"),
        F.max((is_open & (F.col("deleted_flg") == 0)).cast("int")).alias("_open_live"),
    )
    w = Window.partitionBy("terminal_id").orderBy("effective_from", "effective_to").rowsBetween(
        Window.unboundedPreceding, -1
    )
    overl = (
        history.withColumn("_prev_end", F.max("effective_to").over(w))
        .where(F.col("effective_from") <= F.col("_prev_end"))
        .select("terminal_id")
        .distinct()
        .withColumn("violation", F.lit("overlap"))
    )
    laws = per_id.select(
        "terminal_id",
        F.explode(
            F.filter(
                F.array(
                    F.when(F.col("_open") > 1, F.lit("open_versions")),
                    F.when(F.col("_inv") > 0, F.lit("inverted")),
                    F.when((F.col("_open_tomb") == 1) & (F.col("_open_live") == 1), F.lit("open_tombstone_then_version")),
                ),
                lambda x: x.isNotNull(),
            )
        ).alias("violation"),
    )
    return laws.unionByName(overl)


def check_history_integrity(spark: SparkSession, folder: str) -> DataFrame:
    return history_violations(_history(spark, folder))


def transactions_with_terminal_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated transaction with the terminal version valid at its time.

    An equi-join on the terminal id with the interval as a residual; versions
    of one terminal do not overlap, so at most one matches.  The history is
    a small fixed-size table that Spark's size-checked broadcast picks up.
    """
    inp = read_inputs(spark, folder)
    t = feeds.read_transactions(inp.txn_feed).where(F.col("trans_date").isNotNull()).select(
        "trans_id", "trans_date", "terminal"
    )
    h = L.replay_terminal_snapshots(inp.terminal_snapshots).history.select(
        F.col("terminal_id").alias("_tid"), "effective_from", "effective_to", "terminal_city", "terminal_type",
        "deleted_flg",
    )
    cond = (t["terminal"] == h["_tid"]) & t["trans_date"].between(h["effective_from"], h["effective_to"])
    j = t.join(h, cond, "left")
    return j.select("trans_id", "trans_date", "terminal", "terminal_city", "terminal_type", "deleted_flg")

