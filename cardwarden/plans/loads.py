"""Date-ordered loads of the three feeds, computed set-based.

A daily load applies files one after another, and a file's fate can depend
on earlier files: a transaction id already stored by an *accepted* earlier
file rejects the later file; a blacklist file that repeats a passport is
rejected unless that passport was stored before.  Replaying file by file
would cost one Spark job per file over the growing fact.  Instead:

1. Spark computes every per-file check in one pass (grouped counts, anti
   joins, row predicates) and the cross-file dependencies (which earlier
   files share an id, or list a repeated passport).
2. Only per-file metadata reaches the driver: one row per file plus the
   dependency lists between files.  The driver walks the files in date order
   and settles each verdict.
3. Spark then selects the rows of accepted files: the fact, the blacklist,
   the snapshots to apply.

What a warehouse has stored already counts as loaded before the first file.

The terminal history replay is a per-terminal state machine (a version's
attributes only change when a snapshot differs from the *version*, not from
the previous snapshot), folded over the terminal's rows in order: one row per
applied snapshot, bounded by the number of files.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden.functions.columns import day_start, ntz_literal, parse_amount, parse_timestamp, text_length
from cardwarden.plans.tables import stored as stored_table
from cardwarden.schemas import (
    OPER_RESULTS,
    OPER_TYPES,
    SENTINEL,
    TERMINAL_ATTRS,
    TERMINAL_HISTORY_COLUMNS,
    TERMINAL_TYPES,
    TXN_LENGTHS,
)
from cardwarden.sources.feeds import BLACKLIST, TERMINALS, TRANSACTIONS, routed

# Order in which the first failing check of a rejected file is named.
REASONS = ("null_key", "duplicate_key", "orphan", "domain", "type", "length")

VERDICT_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("feed", T.StringType()),
        T.StructField("file_date", T.DateType()),
        T.StructField("verdict", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)


@dataclass
class FileVerdict:
    file_name: str
    feed: str
    file_date: dt.date
    accepted: bool
    reason: str | None

    def row(self):
        return (self.file_name, self.feed, self.file_date, "accepted" if self.accepted else "rejected", self.reason)


def verdict_frame(spark: SparkSession, verdicts: Iterable[FileVerdict]) -> DataFrame:
    """Verdicts as a small DataFrame (one row per file)."""
    return spark.createDataFrame([v.row() for v in verdicts], VERDICT_SCHEMA)


def _first_reason(flags: dict[str, bool]) -> str | None:
    return next((r for r in REASONS if flags.get(r)), None)


# ---- transactions ---------------------------------------------------------------


def unreadable() -> Column:
    """Whether a raw transaction row has a time or an amount that can't be read."""
    return (F.col("transaction_date").isNotNull() & parse_timestamp("transaction_date").isNull()) | (
        F.col("amount").isNotNull() & parse_amount("amount").isNull())


def transaction_row_flags(txn_rows: DataFrame, cards: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Transaction rows with one boolean column per row-level check.

    The rows, raw or typed, have :func:`unreadable` as a column.  The orphan
    check is a left join to the distinct card numbers (dimension-sized).
    """
    keys = cards.select(F.col("card_num").alias("_card")).where(F.col("_card").isNotNull()).distinct()
    j = txn_rows.join(keys, txn_rows["card_num"] == keys["_card"], "left")
    return j.withColumns({"f_orphan": F.col("card_num").isNotNull() & F.col("_card").isNull(), **_own_flags(key)}).drop("_card")


def _own_flags(key: str) -> dict[str, Column]:
    """The row-level checks of transactions that need no other table."""
    return {
        "f_null_key": F.col(key).isNull(),
        "f_domain": (F.col("oper_type").isNotNull() & ~F.col("oper_type").isin(*OPER_TYPES))
        | (F.col("oper_result").isNotNull() & ~F.col("oper_result").isin(*OPER_RESULTS)),
        "f_type": F.col("unreadable"),
        "f_length": reduce(lambda a, b: a | b, [text_length(c) > n for c, n in TXN_LENGTHS.items()]),
    }


def _file_flags(flagged: DataFrame, key: str, flag_cols: list[str]) -> DataFrame:
    """Per file: any row flag set, and whether a non-null key repeats within the file."""
    per_key = flagged.groupBy("file_name", "file_date", F.col(key).alias("_k")).agg(
        F.count(F.lit(1)).alias("_n"), *[F.max(F.col(c).cast("int")).alias(c) for c in flag_cols]
    )
    return per_key.groupBy("file_name", "file_date").agg(
        F.max(F.when(F.col("_k").isNotNull() & (F.col("_n") > 1), 1).otherwise(0)).alias("f_dup"),
        *[F.max(c).alias(c) for c in flag_cols],
    )


def transaction_file_checks(rows: DataFrame, cards: DataFrame, stored: DataFrame | None = None) -> tuple[list[dict], dict[str, set[str]]]:
    """Per-file check results and, per file, the earlier files sharing an id.

    ``rows`` are those of :func:`typed_transactions`; ``stored`` the fact that
    they join.  Both results are collected: one row per file, and id-sharing
    pairs bounded by the square of the number of files.
    """
    # Only card numbers and ids travel between tasks, not whole rows.
    per_file = [r.asDict() for r in rows.groupBy("file_name", "file_date").agg(
        *[F.max(flag.cast("int")).alias(name) for name, flag in _own_flags("trans_id").items()]).collect()]
    known_cards = cards.select("card_num").where("card_num is not null").distinct()
    orphans = rows.where("card_num is not null").select("card_num", "file_name").join(known_cards, "card_num", "left_anti")
    with_orphans = {r[0] for r in orphans.select("file_name").distinct().collect()}
    ids = rows.where(F.col("trans_id").isNotNull())
    repeated: set[str] = set()
    if stored is not None:
        low, high = ids.agg(F.min("trans_id"), F.max("trans_id")).first()
        if low is not None:
            # Ids rise with time and files are sorted by them, so most stored files can't hold an id of this range.
            near = stored.where(F.col("trans_id").between(low, high)).select("trans_id")
            repeated = {r[0] for r in ids.join(near, "trans_id", "left_semi").select("file_name").distinct().collect()}

    # After one exchange by id, only the rows of repeated ids are looked at further.
    times = F.count(F.lit(1)).over(Window.partitionBy("trans_id"))
    again = ids.select("trans_id", "file_date", "file_name").withColumn("_times", times).where("_times > 1")
    files = again.groupBy("trans_id", "file_date", "file_name").agg((F.count(F.lit(1)) > 1).alias("twice")).groupBy("trans_id").agg(
        F.sort_array(F.collect_list(F.struct("file_date", "file_name", "twice"))).alias("fs"))
    pairs = (
        files.select("fs").distinct()  # many ids share one list of files
        .select(F.explode("fs").alias("a"), "fs")
        .select("a", F.explode("fs").alias("b"))
        .where((F.col("b.file_date") < F.col("a.file_date")) | (F.col("a.twice") & (F.col("a.file_name") == F.col("b.file_name"))))
        .select(F.col("a.file_name").alias("later"), F.col("b.file_name").alias("earlier"))
        .distinct()
        .collect()
    )
    conflicts: dict[str, set[str]] = {}
    for p in pairs:
        if p["later"] == p["earlier"]:
            repeated.add(p["later"])
        else:
            conflicts.setdefault(p["later"], set()).add(p["earlier"])
    for f in per_file:
        f["f_dup"], f["f_orphan"] = f["file_name"] in repeated, f["file_name"] in with_orphans
    return per_file, conflicts


def resolve_transaction_verdicts(per_file: list[dict], conflicts: dict[str, set[str]]) -> list[FileVerdict]:
    """Walk files in date order: a file fails on its own checks or on an id already stored."""
    accepted: set[str] = set()
    out = []
    for f in sorted(per_file, key=lambda r: (r["file_date"], r["file_name"])):
        stored_dup = any(g in accepted for g in conflicts.get(f["file_name"], ()))
        reason = _first_reason(
            {
                "null_key": bool(f["f_null_key"]),
                "duplicate_key": bool(f["f_dup"]) or stored_dup,
                "orphan": bool(f["f_orphan"]),
                "domain": bool(f["f_domain"]),
                "type": bool(f["f_type"]),
                "length": bool(f["f_length"]),
            }
        )
        ok = reason is None
        if ok:
            accepted.add(f["file_name"])
        out.append(FileVerdict(f["file_name"], TRANSACTIONS, f["file_date"], ok, reason))
    return out


def transaction_verdicts(txn_feed: DataFrame, cards: DataFrame) -> list[FileVerdict]:
    return resolve_transaction_verdicts(*transaction_file_checks(typed_transactions(routed(txn_feed, TRANSACTIONS)), cards))


def typed_transactions(rows: DataFrame) -> DataFrame:
    """Raw feed rows as fact columns, plus ``file_date``, ``file_name`` and whether a value was ``unreadable``."""
    read = rows.select(
        F.col("transaction_id").cast("bigint").alias("trans_id"),
        parse_timestamp("transaction_date").alias("trans_date"),
        "card_num",
        "oper_type",
        parse_amount("amount").alias("amt"),
        "oper_result",
        "terminal",
        "file_date",
        "file_name",
        F.col("transaction_date").isNotNull().alias("_dated"),
        F.col("amount").isNotNull().alias("_priced"),
    )
    # Judged by what was read, since reading a text is what costs most here.
    unread = (F.col("_dated") & F.col("trans_date").isNull()) | (F.col("_priced") & F.col("amt").isNull())
    return read.withColumn("unreadable", unread).drop("_dated", "_priced")


def accepted_rows(df: DataFrame, spark: SparkSession, verdicts: list[FileVerdict]) -> DataFrame:
    """Rows of ``df`` whose ``file_name`` was accepted (a join to a table of file names)."""
    names = [(v.file_name,) for v in verdicts if v.accepted]
    ok = spark.createDataFrame(names, "file_name string")
    # One row per file: bounded by the number of delivered files.
    return df.join(F.broadcast(ok), "file_name", "left_semi")


def load_transaction_files(txn_feed: DataFrame, cards: DataFrame) -> tuple[DataFrame, list[FileVerdict]]:
    """The fact after applying every routed transaction file in date order.

    The text is parsed once: the checks and the fact read the stored result.
    """
    typed = stored_table(typed_transactions(routed(txn_feed, TRANSACTIONS)), "typed-transactions")
    verdicts = resolve_transaction_verdicts(*transaction_file_checks(typed, cards))
    return accepted_rows(typed, txn_feed.sparkSession, verdicts).drop("unreadable"), verdicts


# ---- blacklist ------------------------------------------------------------------


def blacklist_verdicts(blacklist_feed: DataFrame, stored: DataFrame | None = None) -> list[FileVerdict]:
    """Verdicts of the blacklist files in date order, joining the passports ``stored`` before.

    A passport repeated within a file is harmless if a file accepted earlier
    listed it.  Most files repeat none, so their verdict is clear at once; what
    reaches the driver about the others is, for each repeated passport that no
    such file listed, the set of other earlier files that did.  Cumulative files
    list a passport in one stretch, so few sets are different.
    """
    rows = routed(blacklist_feed, BLACKLIST)
    known = rows.select(F.lit(None).cast("string").alias("passport"), F.lit(True).alias("_stored")).limit(0) if stored is None else (
        stored.select(F.col("passport_num").alias("passport"), F.lit(True).alias("_stored")))
    per_passport = rows.groupBy("file_name", "file_date", "passport").count().join(known, "passport", "left")
    listed, new = F.col("passport").isNotNull(), F.col("_stored").isNull()
    files = per_passport.groupBy("file_name", "file_date").agg(
        F.bool_or(~listed).alias("has_null"), F.coalesce(F.bool_or(text_length("passport") > 11), F.lit(False)).alias("too_long"),
        F.bool_or(listed).alias("has_passport"), F.bool_or(listed & new & (F.col("count") > 1)).alias("repeats")).collect()
    clear = [f["file_name"] for f in files if not (f["has_null"] or f["too_long"] or f["repeats"])]
    unsettled: dict[str, list[set[str]]] = {}
    if any(f["repeats"] for f in files):
        repeated = per_passport.where(listed & new & (F.col("count") > 1)).select("passport", F.col("file_name").alias("later"), F.col("file_date").alias("_date"))
        before = per_passport.select("passport", F.col("file_name").alias("earlier"), "file_date")
        sets = repeated.join(before, "passport").groupBy("passport", "later").agg(
            F.collect_set(F.when(F.col("file_date") < F.col("_date"), F.col("earlier"))).alias("earlier"))
        for r in sets.where(~F.arrays_overlap("earlier", F.lit(clear).cast("array<string>"))).select("later", F.sort_array("earlier").alias("earlier")).distinct().collect():
            unsettled.setdefault(r["later"], []).append(set(r["earlier"]))
    accepted: set[str] = set()
    stored_any = stored is not None and not stored.isEmpty()
    out = []
    for f in sorted(files, key=lambda r: (r["file_date"], r["file_name"])):
        reason = _first_reason({
            "null_key": f["has_null"] and not stored_any, "length": f["too_long"],
            "duplicate_key": any(not earlier & accepted for earlier in unsettled.get(f["file_name"], []))})
        if reason is None:
            accepted.add(f["file_name"])
            stored_any = stored_any or f["has_passport"]
        out.append(FileVerdict(f["file_name"], BLACKLIST, f["file_date"], reason is None, reason))
    return out


def stored_blacklist(blacklist_feed: DataFrame, verdicts: list[FileVerdict]) -> DataFrame:
    """Passports of accepted files, each with the entry day and the file date of its first accepted file."""
    spark = blacklist_feed.sparkSession
    rows = accepted_rows(routed(blacklist_feed, BLACKLIST), spark, verdicts).where(F.col("passport").isNotNull())
    first = rows.groupBy(F.col("passport").alias("passport_num")).agg(
        F.min_by(F.struct(F.to_date("date").alias("entry_dt"), "file_date"), F.col("file_date")).alias("_f")
    )
    return first.select("passport_num", "_f.entry_dt", "_f.file_date")


def load_blacklist_files(blacklist_feed: DataFrame) -> tuple[DataFrame, list[FileVerdict]]:
    verdicts = blacklist_verdicts(blacklist_feed)
    return stored_blacklist(blacklist_feed, verdicts), verdicts


# ---- terminals ------------------------------------------------------------------


def terminal_verdicts(terminal_snapshots: DataFrame) -> list[FileVerdict]:
    """Snapshot files are judged on their own rows only."""
    rows = routed(terminal_snapshots, TERMINALS)
    flagged = rows.withColumns(
        {
            "f_null_key": F.col("terminal_id").isNull(),
            "f_domain": F.col("terminal_type").isNotNull() & ~F.col("terminal_type").isin(*TERMINAL_TYPES),
            "f_length": (text_length("terminal_id") > 5)
            | (text_length("terminal_type") > 3)
            | (text_length("terminal_city") > 128)
            | (text_length("terminal_address") > 128),
        }
    )
    per_file = _file_flags(flagged, "terminal_id", ["f_null_key", "f_domain", "f_length"]).collect()
    out = []
    for f in sorted(per_file, key=lambda r: (r["file_date"], r["file_name"])):
        reason = _first_reason(
            {
                "null_key": bool(f["f_null_key"]),
                "duplicate_key": bool(f["f_dup"]),
                "domain": bool(f["f_domain"]),
                "length": bool(f["f_length"]),
            }
        )
        out.append(FileVerdict(f["file_name"], TERMINALS, f["file_date"], reason is None, reason))
    return out


def _replay(n_snapshots: int, null_safe: bool) -> Column:
    """The changes of one terminal over the applied snapshots (indices 0..n-1), from its rows ``_rows`` in order.

    A row of index -1 is the terminal's stored open version.  Each change
    (new, returned, updated, deleted) opens a version, so the changes are the
    history; a deleted terminal keeps its last attributes.
    """
    attrs = ", ".join(f"{a}: string" for a in TERMINAL_ATTRS)

    def opened(row: Column, idx: Column, change: Column) -> Column:
        return F.array(F.struct(*[row[a].alias(a) for a in TERMINAL_ATTRS], idx.cast("int").alias("idx"), change.alias("change")))

    def differs(old: Column, new: Column) -> Column:
        if null_safe:
            return reduce(lambda a, b: a | b, [~old[a].eqNullSafe(new[a]) for a in TERMINAL_ATTRS])
        return reduce(lambda a, b: a | b, [F.coalesce(old[a] != new[a], F.lit(False)) for a in TERMINAL_ATTRS])

    def state(version: Column, live: Column, last: Column, changes: Column) -> Column:
        return F.struct(version.alias("version"), live.alias("live"), last.alias("last"), changes.alias("changes"))

    def step(at: Column, row: Column) -> Column:
        now = F.struct(*[row[a].alias(a) for a in TERMINAL_ATTRS])
        missed = at["live"] & (row["idx"] > at["last"] + 1)
        gone = F.when(missed, opened(at["version"], at["last"] + 1, F.lit("deleted"))).otherwise(F.array())
        change = F.when(at["version"].isNull(), F.lit("new")).when(~at["live"] | missed, F.lit("returned")).when(differs(at["version"], now), F.lit("updated"))
        new = F.when(change.isNotNull(), opened(now, row["idx"], change)).otherwise(F.array())
        return F.when(row["idx"] < 0, state(now, row["deleted_flg"] == 0, F.lit(-1), at["changes"])).otherwise(
            state(F.when(change.isNull(), at["version"]).otherwise(now), F.lit(True), row["idx"], F.concat(at["changes"], gone, new)))

    def end(at: Column) -> Column:
        missed = at["live"] & (at["last"] + 1 < n_snapshots)
        return F.concat(at["changes"], F.when(missed, opened(at["version"], at["last"] + 1, F.lit("deleted"))).otherwise(F.array()))

    nothing = state(F.lit(None).cast(f"struct<{attrs}>"), F.lit(False), F.lit(-1), F.array().cast(f"array<struct<{attrs}, idx: int, change: string>>"))
    return F.aggregate("_rows", nothing, step, end)


@dataclass
class TerminalReplay:
    """Result of replaying the snapshots: history, per-snapshot changes and verdicts."""

    history: DataFrame
    changes: DataFrame
    verdicts: list[FileVerdict]
    dates: list[dt.date]


def terminal_changes(terminal_snapshots: DataFrame, applied: list[FileVerdict], null_safe: bool = False,
                     current: DataFrame | None = None) -> DataFrame:
    """What each applied snapshot changed, against the snapshots before it and the ``current`` open versions."""
    spark = terminal_snapshots.sparkSession
    index = F.broadcast(spark.createDataFrame([(v.file_name, i, v.file_date) for i, v in enumerate(applied)],
                                              "file_name string, idx int, snapshot_date date"))
    rows = routed(terminal_snapshots, TERMINALS).join(index, "file_name").select("terminal_id", *TERMINAL_ATTRS, "idx", F.lit(0).alias("deleted_flg"))
    if current is not None:
        rows = rows.unionByName(current.select("terminal_id", *TERMINAL_ATTRS, F.lit(-1).alias("idx"), "deleted_flg"))
    # One entry per applied snapshot at most.
    listed = rows.groupBy("terminal_id").agg(F.array_sort(F.collect_list(F.struct("idx", *TERMINAL_ATTRS, "deleted_flg"))).alias("_rows"))
    changes = listed.select("terminal_id", F.inline(_replay(len(applied), null_safe)))
    return changes.join(index, "idx").select("snapshot_date", "terminal_id", "change", *TERMINAL_ATTRS)


def versions(changes: DataFrame) -> DataFrame:
    """Each change as the version that it opens."""
    return changes.select("terminal_id", *TERMINAL_ATTRS, day_start("snapshot_date").alias("effective_from"),
                          (F.col("change") == "deleted").cast("int").alias("deleted_flg"))


def with_ends(opened: DataFrame) -> DataFrame:
    """Versions with their end: one second before the terminal's next version, which one terminal has at most one of per snapshot."""
    later = F.lead("effective_from").over(Window.partitionBy("terminal_id").orderBy("effective_from"))
    return opened.withColumn("effective_to", F.coalesce((later - F.expr("INTERVAL 1 SECOND")).cast("timestamp_ntz"), ntz_literal(SENTINEL)))


def replay_terminal_snapshots(terminal_snapshots: DataFrame, null_safe: bool = False,
                              verdicts: list[FileVerdict] | None = None) -> TerminalReplay:
    """Type-2 history of terminals after applying every valid snapshot in date order.

    Load time of a snapshot is its file date at 00:00:00; a closed version
    ends one second before the load that closed it.  Ids missing from a
    snapshot are closed and get an open tombstone (deleted_flg 1) with their
    last attributes; a returning id closes its tombstone.
    """
    verdicts = verdicts if verdicts is not None else terminal_verdicts(terminal_snapshots)
    applied = [v for v in verdicts if v.accepted]
    changes = terminal_changes(terminal_snapshots, applied, null_safe)
    return TerminalReplay(with_ends(versions(changes)).select(*TERMINAL_HISTORY_COLUMNS), changes, verdicts, [v.file_date for v in applied])
