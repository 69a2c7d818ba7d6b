"""The card warehouse on shared storage, and its runs.

A delivery brings files of one or more days.  It is loaded in one go, with the
same result as file by file in date order, and joins what earlier deliveries
stored.  Every table grows by run, one for each delivered day, so that each
report can be computed as of its own run:

* ``dim_clients``, ``dim_accounts``, ``dim_cards``: the seed dimensions as open
  type-2 versions, written once.
* ``fact_transactions``, ``fact_blacklist``: the rows of accepted files.
* ``terminal_versions``: the versions that each terminal snapshot opened; a
  version ends where the terminal's next one begins.
* ``rejected_<feed>``: rows of rejected files as delivered; ``archive``: the
  accepted files themselves, where a delivery consists of files.
* ``hits``: the hits found for a report, kept so that a report that was cut
  short goes on from them; ``report``: those that each run was the first to find.

:mod:`cardwarden.plans.store` keeps the tables and the markers of finished
steps.  A stopped run is resumed by calling it again.
"""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden.functions.columns import ntz_literal, text_length
from cardwarden.operators import rules
from cardwarden.operators.owners import card_profiles, owned_transactions
from cardwarden.plans import loads as L
from cardwarden.plans.fraud import RuleInputs
from cardwarden.plans.store import Store, empty
from cardwarden.plans.tables import stored as stored_table
from cardwarden.schemas import (
    ACCOUNT_HISTORY,
    BLACKLIST,
    BLACKLIST_FEED,
    CARD_HISTORY,
    CLIENT_HISTORY,
    DIM_ACCOUNTS,
    DIM_CARDS,
    DIM_CLIENTS,
    DIM_TERMINALS,
    FACT_BLACKLIST,
    FACT_TRANSACTIONS,
    FRESHNESS,
    FRESHNESS_TABLES,
    HIT,
    HIT_COLUMNS,
    METADATA,
    NEVER_LOADED,
    REPORT,
    REPORT_COLUMNS,
    REPORT_ROW,
    SEED_FROM_CARDS,
    SEED_FROM_CLIENTS,
    SENTINEL,
    TERMINAL,
    TERMINAL_FEED,
    TERMINAL_HISTORY_COLUMNS,
    TRANSACTION,
    TXN_FEED,
)
from cardwarden.sources import feeds

VERSION = T.StructType([*TERMINAL.fields, T.StructField("effective_from", T.TimestampNTZType()), T.StructField("deleted_flg", T.IntegerType())])
FEED_SCHEMAS = {feeds.TRANSACTIONS: TXN_FEED, feeds.TERMINALS: TERMINAL_FEED, feeds.BLACKLIST: BLACKLIST_FEED}
LOADED_TABLES = {feeds.TRANSACTIONS: FACT_TRANSACTIONS, feeds.TERMINALS: DIM_TERMINALS, feeds.BLACKLIST: FACT_BLACKLIST}


class Stop(Exception):
    """Raised by a stop hook to interrupt a run (used to exercise restarts)."""


class Warehouse:
    """A warehouse rooted at ``root``; all state lies in files under it."""

    TABLES = {
        "dim_clients": CLIENT_HISTORY,
        "dim_accounts": ACCOUNT_HISTORY,
        "dim_cards": CARD_HISTORY,
        "terminal_versions": VERSION,
        "fact_transactions": TRANSACTION,
        "fact_blacklist": BLACKLIST,
        "report": REPORT_ROW,
        "freshness": FRESHNESS,
        "stg_transactions": TRANSACTION,
        "stg_terminals": TERMINAL,
        "stg_passport_blacklist": BLACKLIST,
    }

    def __init__(self, spark: SparkSession, root: str, stop_hook: Callable[[str], None] | None = None):
        self.spark = spark
        self.store = Store(spark, root)
        self.stop_hook = stop_hook or (lambda point: None)

    def _put(self, df: DataFrame, table: str, *order: str) -> None:
        self.stop_hook(f"{table}:before-write")
        self.store.put(df, table, *order)
        self.stop_hook(f"{table}:written")

    def _mark(self, step: str, content: dict) -> None:
        self.stop_hook(f"{step}:before-mark")
        self.store.mark(step, content)
        self.stop_hook(f"{step}:marked")

    # ---- creation and seed ---------------------------------------------------

    def init(self) -> None:
        """Create every table as a typed empty Parquet folder when absent."""
        for name, schema in self.TABLES.items():
            if not self.store.exists(name, "_empty"):
                empty(self.spark, schema).write.mode("overwrite").parquet(f"{self.store.root}/{name}/_empty")

    def load_seed(self, holders: DataFrame, accounts: DataFrame, cards: DataFrame, seed_ts: dt.datetime) -> bool:
        """Validate and load the three master tables once; False when rejected."""
        if self.store.marks("seed"):
            return True
        if seed_problems(holders, accounts, cards):
            return False
        for name, df, start in (("dim_clients", holders, SEED_FROM_CLIENTS), ("dim_accounts", accounts, SEED_FROM_CLIENTS),
                                ("dim_cards", cards, SEED_FROM_CARDS)):
            rows = df.withColumns({"effective_from": ntz_literal(start), "effective_to": ntz_literal(SENTINEL), "deleted_flg": F.lit(0)})
            self._put(rows.select(*self.TABLES[name].names, F.lit("seed").alias("run")), name)
        self._mark("seed", {"stamps": [[t, str(seed_ts)] for t in (DIM_CLIENTS, DIM_ACCOUNTS, DIM_CARDS)]})
        return True

    def dimension(self, name: str) -> DataFrame:
        return self.store.rows(name, self.TABLES[name], self.store.marks("seed")).drop("run")

    def card_count(self) -> int:
        """Rows of the card dimension: the bound on card profiles."""
        if not hasattr(self, "_cards"):
            self._cards = self.dimension("dim_cards").count()
        return self._cards

    # ---- the stored state ------------------------------------------------------

    def files(self) -> dict[str, list[L.FileVerdict]]:
        """The files judged so far with their verdicts, by run and in the order of the runs."""
        return {run: [L.FileVerdict(name, feed, dt.date.fromisoformat(day), ok, reason) for name, feed, day, ok, reason in files]
                for load in self.store.marks("load").values() for run, files in load["runs"].items()}

    def verdicts(self) -> DataFrame:
        """Verdict of every file the runs judged."""
        return L.verdict_frame(self.spark, [v for files in self.files().values() for v in files])

    def _runs(self, feed: str, accepted: bool = True) -> list[str]:
        return [run for run, files in self.files().items() if any(v.feed == feed and v.accepted == accepted for v in files)]

    def fact(self, by_run: bool = False) -> DataFrame:
        """All stored transactions; ``by_run`` keeps the run that stored each row."""
        runs = self._runs(feeds.TRANSACTIONS) + [r for repair in self.store.marks("repair").values() for r in repair["runs"]]
        rows = self.store.rows("fact_transactions", TRANSACTION, runs)
        return rows if by_run else rows.drop("run")

    def blacklist(self, by_run: bool = False) -> DataFrame:
        rows = self.store.rows("fact_blacklist", BLACKLIST, self._runs(feeds.BLACKLIST))
        return rows if by_run else rows.drop("run")

    def terminal_history(self, by_run: bool = False) -> DataFrame:
        rows = L.with_ends(self.store.rows("terminal_versions", VERSION, self._runs(feeds.TERMINALS)))
        return rows.select(*TERMINAL_HISTORY_COLUMNS, *(["run"] if by_run else []))

    def report(self) -> DataFrame:
        return self.store.rows("report", REPORT_ROW, self._reported()).drop("run")

    def _reported(self) -> list[str]:
        return [run for report in self.store.marks("report").values() for run in report["runs"]]

    def rejected(self, feed: str) -> DataFrame:
        """Rows of the feed's rejected files, as delivered."""
        return self.store.rows(f"rejected_{feed}", FEED_SCHEMAS[feed], self._runs(feed, accepted=False)).drop("run")

    def staging(self, feed: str) -> DataFrame:
        """Typed rows of the feed's newest file, accepted or not."""
        runs = sorted(self._runs(feed) + self._runs(feed, accepted=False))[-1:]
        return self.store.rows(f"stg_{feed}", self.TABLES[f"stg_{feed}"], runs).drop("run")

    def freshness(self) -> DataFrame:
        """Last load time per registered table; never-loaded tables show 1900-01-01."""
        stamps = [stamp for kind in ("seed", "load", "repair", "report") for mark in self.store.marks(kind).values() for stamp in mark["stamps"]]
        latest = {table: max(dt.datetime.fromisoformat(at) for name, at in stamps if name == table) for table, _ in stamps}
        return self.spark.createDataFrame([(t, latest.get(t, NEVER_LOADED)) for t in FRESHNESS_TABLES], FRESHNESS)

    def write_freshness_table(self) -> None:
        """Materialize the freshness table from the recorded stamps."""
        self._put(self.freshness().withColumn("run", F.lit("current")), "freshness")

    def publish(self) -> list[str]:
        """Open the finished tables to SQL in this session, as views under their own names."""
        tables = {
            DIM_CLIENTS: self.dimension("dim_clients"), DIM_ACCOUNTS: self.dimension("dim_accounts"),
            DIM_CARDS: self.dimension("dim_cards"), DIM_TERMINALS: self.terminal_history(),
            FACT_TRANSACTIONS: self.fact(), FACT_BLACKLIST: self.blacklist(),
            REPORT: self.report(), METADATA: self.freshness(),
        }
        for name, table in tables.items():
            table.createOrReplaceTempView(name)
        return list(tables)

    # ---- loading a delivery ------------------------------------------------------

    def load(self, rows: dict[str, DataFrame], cards: DataFrame, settled: Sequence[L.FileVerdict] = (),
             delivered: DataFrame | None = None, archive: bool = True) -> list[L.FileVerdict]:
        """Judge and load the files of a delivery that were not judged before.

        ``rows`` are feed rows by feed.  ``settled`` are the verdicts of files
        that left no rows: unusable ones, and empty ones.  ``delivered`` are the files themselves, if the
        delivery consists of files: accepted ones go to the table ``archive``
        unless it is left to the caller, rejected ones to ``quarantine``.
        """
        judged = [v.file_name for files in self.files().values() for v in files]
        new = {feed: df.where(~F.col("file_name").isin(judged)) if judged else df for feed, df in rows.items()}
        number = f"{len(self.store.marks('load')) + 1:06d}"
        run = F.concat(F.lit(f"{number}-"), F.date_format("file_date", "yyyy-MM-dd")).alias("run")
        settled = [v for v in settled if v.file_name not in judged]
        verdicts = [v for v in settled if v.feed != feeds.TERMINALS]
        if feeds.TRANSACTIONS in new:
            verdicts += self._load_transactions(new[feeds.TRANSACTIONS], cards, run, f"{number}-")
        if feeds.TERMINALS in new:
            verdicts += self._load_terminals(new[feeds.TERMINALS], run, [v for v in settled if v.feed == feeds.TERMINALS])
        if feeds.BLACKLIST in new:
            verdicts += self._load_blacklist(new[feeds.BLACKLIST], run)
        if not verdicts:
            return []
        for feed, df in new.items():
            names = [v.file_name for v in verdicts if v.feed == feed and not v.accepted]
            if names:
                self._put(feeds.routed(df.where(F.col("file_name").isin(names)), feed).select(*FEED_SCHEMAS[feed].names, run), f"rejected_{feed}")
        if delivered is not None:
            by_run = F.lit(f"{number}").alias("run")
            for table, accepted in (("archive", True), ("quarantine", False))[not archive:]:
                names = [v.file_name for v in verdicts if v.accepted == accepted]
                self._put(delivered.where(F.col("file_name").isin(names)).select("file_name", "content", by_run), table)
        runs: dict[str, list] = {}
        for v in sorted(verdicts, key=lambda v: (v.file_date, v.file_name)):
            runs.setdefault(f"{number}-{v.file_date}", []).append([v.file_name, v.feed, str(v.file_date), v.accepted, v.reason])
        stamps = [[LOADED_TABLES[v.feed], f"{v.file_date} 00:00:00"] for v in verdicts if v.accepted]
        self._mark(f"load-{number}", {"runs": runs, "stamps": stamps})
        return verdicts

    def _stage(self, df: DataFrame, feed: str, verdicts: list[L.FileVerdict], run: Column) -> None:
        if verdicts:
            newest = max(verdicts, key=lambda v: v.file_date).file_name
            self._put(df.where(F.col("file_name") == newest).select(*self.TABLES[f"stg_{feed}"].names, run), f"stg_{feed}")

    def _load_transactions(self, feed: DataFrame, cards: DataFrame, run: Column, prefix: str) -> list[L.FileVerdict]:
        """Rows are parsed once, into the fact's own partitions; those of rejected files stay out of sight there."""
        typed = L.typed_transactions(feeds.routed(feed, feeds.TRANSACTIONS))
        self._put(typed.select("*", run), "fact_transactions", "trans_id")
        extra = [T.StructField("file_date", T.DateType()), T.StructField("file_name", T.StringType()), T.StructField("unreadable", T.BooleanType())]
        days = [r[0] for r in feeds.routed(feed.select("file_name").distinct(), feeds.TRANSACTIONS).select("file_date").collect()]
        written = self.store.rows("fact_transactions", T.StructType([*TRANSACTION.fields, *extra]), [f"{prefix}{d}" for d in days])
        verdicts = L.resolve_transaction_verdicts(*L.transaction_file_checks(written, cards, self.fact() if self.files() else None))
        self._stage(written.drop("run"), feeds.TRANSACTIONS, verdicts, run)
        return verdicts

    def _load_terminals(self, feed: DataFrame, run: Column, settled: list[L.FileVerdict]) -> list[L.FileVerdict]:
        """A snapshot that is not newer than the newest applied one came too late and is rejected."""
        latest = max((v.file_date for files in self.files().values() for v in files if v.feed == feeds.TERMINALS and v.accepted), default=dt.date.min)
        verdicts = [L.FileVerdict(v.file_name, v.feed, v.file_date, False, "out_of_order") if v.accepted and v.file_date <= latest else v
                    for v in sorted([*L.terminal_verdicts(feed), *settled], key=lambda v: v.file_date)]
        applied = [v for v in verdicts if v.accepted]
        if applied:
            current = self.terminal_history().where(F.col("effective_to") == ntz_literal(SENTINEL))
            changes = L.terminal_changes(feed, applied, current=current)
            self._put(L.versions(changes).withColumn("file_date", F.to_date("effective_from")).select(*VERSION.names, run), "terminal_versions")
        self._stage(feeds.routed(feed, feeds.TERMINALS), feeds.TERMINALS, verdicts, run)
        return verdicts

    def _load_blacklist(self, feed: DataFrame, run: Column) -> list[L.FileVerdict]:
        stored = self.blacklist().select("passport_num")
        verdicts = L.blacklist_verdicts(feed, stored)
        if any(v.accepted for v in verdicts):
            new = L.stored_blacklist(feed, verdicts).join(stored, "passport_num", "left_anti")
            self._put(new.select(*BLACKLIST.names, run), "fact_blacklist")
        self._stage(feeds.read_blacklist(feed), feeds.BLACKLIST, verdicts, run)
        return verdicts

    # ---- the report ----------------------------------------------------------

    def write_reports(self, gap: str = rules.COMPONENT) -> None:
        """Report every run loaded since the last report, all in one job; a run with a rejected file gets none."""
        seen = {run for report in self.store.marks("report").values() for run in (*report["runs"], *report["skipped"])}
        due = {run: all(v.accepted for v in files) for run, files in self.files().items() if run not in seen}
        if not due:
            return
        good = [run for run, ok in due.items() if ok]
        if good:
            new = unreported(self._found_hits(good, gap), self.report())
            report_dt = F.to_timestamp_ntz(F.concat(F.substring("run", 8, 10), F.lit(" 23:59:59")))
            self._put(new.withColumn("report_dt", report_dt).select(*REPORT_COLUMNS, "run"), "report")
        self._mark(f"report-{max(due)}", {"runs": good, "skipped": [r for r in due if r not in good],
                                          "stamps": [[REPORT, f"{run[7:]} 23:59:59"] for run in good]})

    def _found_hits(self, due: Collection[str], gap: str) -> DataFrame:
        """The :meth:`first_hits` of the ``due`` runs, found once and stored: a report stopped after that does not look for them again."""
        # The rows behind the hits change only with the runs and repairs that are named here.
        step = f"hits-{min(due)}-{max(due)}-{gap}-{len(self.store.marks('repair'))}"
        if step not in self.store.marks("hits"):
            hits = self.first_hits(due, gap)
            self._put(hits.select(*HIT_COLUMNS, F.col("run").alias("first_run"), F.lit(step).alias("run")), "hits")
            self._mark(step, {})
        schema = T.StructType([*HIT.fields, T.StructField("first_run", T.StringType())])
        return self.store.rows("hits", schema, [step]).drop("run").withColumnRenamed("first_run", "run")

    def append_report(self, hits: DataFrame, report_ts: dt.datetime) -> None:
        """Append hits not stored before this run, stamped with ``report_ts``; a rerun appends nothing."""
        run = f"at-{report_ts:%Y-%m-%dT%H%M%S}"
        if f"report-{run}" in self.store.marks("report"):
            return
        new = unreported(hits, self.report()).withColumn("report_dt", ntz_literal(report_ts))
        self._put(new.select(*REPORT_COLUMNS, F.lit(run).alias("run")), "report")
        self._mark(f"report-{run}", {"runs": [run], "skipped": [], "stamps": [[REPORT, str(report_ts)]]})

    def first_hits(self, due: Collection[str], gap: str = rules.COMPONENT) -> DataFrame:
        """Hits of the five rules that the reports of the ``due`` runs can be the first to see, with their ``run``.

        Each report sees the warehouse as loaded by its run.  Codes 1 to 3
        first show in the first report after both the transaction and its
        passport's listing were stored.  For codes 4 and 5 a late row or a changed
        terminal can bring forward or break hits among older rows, so
        :func:`first_hops` and :func:`first_guesses` find the hits of all reports
        from one ordered pass each.  All other hits were seen before.
        Of equal hits, those of the earliest run count.
        """
        stored = sorted({*self.files(), *(r for repair in self.store.marks("repair").values() for r in repair["runs"])})
        numbers = sorted(due)
        reports = sorted({*due, *(r for r in self._reported() if r[:1].isdigit())})

        def first_report(run: str) -> int:
            """The due report that is the first to see a run, by number; -1 when an earlier report saw it."""
            first = next((r for r in reports if r >= run), None)
            return len(numbers) if first is None else bisect_left(numbers, first) if first in due else -1

        number = F.create_map(*[F.lit(x) for run in stored for x in (run, first_report(run))])
        facts = self.fact(by_run=True).withColumn("since", number[F.col("run")]).where(F.col("since") < len(numbers)).drop("run")
        listing = self.blacklist(by_run=True).groupBy("passport_num").agg(F.min("entry_dt").alias("listed_dt"), number[F.min("run")].alias("listed_since"))
        profiles = card_profiles(self.dimension("dim_cards"), self.dimension("dim_accounts"), self.dimension("dim_clients"))
        point = rules.point_rule_hits(owned_transactions(facts, profiles.join(listing, "passport_num", "left"), self.card_count()),
                                      keep=["since", "listed_since"])
        point = point.withColumn("report", F.when(F.col("event_code") == 1, F.greatest("since", "listed_since")).otherwise(F.col("since"))).where(
            F.col("report").between(0, len(numbers) - 1)).drop("since", "listed_since")

        card_chunks, passport_chunks = RuleInputs(self.fact(), profiles, None, self.card_count()).chunk_plans()
        later = len(reports) > len(due)
        guessing = facts.where("card_num is not null")
        if later:  # cards without a new row have the runs that an earlier report saw
            guessing = guessing.join(guessing.where("since >= 0").select("card_num").distinct(), "card_num", "left_semi")
        guesses = first_guesses(guessing, profiles, gap, chunks=card_chunks)
        terminals = self.terminal_history(by_run=True).withColumn("opened", number[F.col("run")]).drop("run")
        closed = F.lead("opened").over(Window.partitionBy("terminal_id").orderBy("effective_from"))
        terminals = terminals.withColumn("until", F.coalesce(closed, F.lit(len(numbers))))
        placed = owned_transactions(facts, profiles, self.card_count()).join(terminals, F.col("terminal") == F.col("terminal_id"))
        if later:  # passports without a change have the hops that an earlier report saw
            moved = placed.where(F.greatest("since", "opened").between(0, len(numbers) - 1)).select(F.col("passport_num").alias("_key")).distinct()
            placed = placed.join(moved, F.col("passport_num").eqNullSafe(F.col("_key")), "left_semi")
        # A row is in service from the first report after it was stored and its terminal's version opened.
        in_service = placed.where("deleted_flg = 0").withColumn("since", F.greatest("since", "opened", F.lit(0))).where("since < until")
        hops = first_hops(in_service, gap, chunks=passport_chunks, every_report=False)
        counted = point.unionByName(hops).unionByName(guesses).groupBy(*HIT_COLUMNS, "report").count()
        first = counted.groupBy(*HIT_COLUMNS).agg(F.min(F.struct("report", "count")).alias("first"))
        run = F.get(F.array(*map(F.lit, numbers)), F.col("first.report")).alias("run")
        return first.select(*HIT_COLUMNS, run, F.explode(F.sequence(F.lit(1), F.col("first.count")))).drop("col")


def first_guesses(rows: DataFrame, profiles: DataFrame, gap: str = rules.COMPONENT, depth: int = 8, chunks: DataFrame | None = None) -> DataFrame:
    """Code 5: the runs with a transaction that is new in a ``report``, for all reports.

    ``rows`` are transactions with a card; report ``since`` is the first to see
    them.  Each looks back at ``depth`` others, which nearly always hold its
    three predecessors in every report.  Cards where they do not are judged
    again, for each report by its new rows and their neighbours.
    """
    found = stored_table(rules.guesses_by_report(rows, gap, depth, chunks).where("report >= 0"), "guesses")
    hits = found.where("settled").drop("settled")
    again = None
    if not found.where("not settled").isEmpty():
        open_cards = found.where("not settled").select("card_num").distinct()
        hits = hits.join(open_cards, "card_num", "left_anti")
        held = rows.join(open_cards, "card_num", "left_semi").join(profiles, "card_num").withColumnRenamed("since", "run")
        near = near_new_rows(held, held.where("run >= 0").withColumn("report", F.col("run")), "card_num", 3).withColumn("fresh", F.col("run") == F.col("report"))
        fresh = ["fresh", *[f"prev_fresh_{k}" for k in (1, 2, 3)]]
        again = rules.fraud_amount_guessing(near, gap, key="sequence", keep=["report", *fresh], context=["fresh"]).where(" or ".join(fresh)).drop(*fresh)
    hits = rules.tag_events(hits.join(profiles, "card_num"), 5, keep=["report"])
    return hits if again is None else hits.unionByName(again)


def first_hops(rows: DataFrame, gap: str = rules.COMPONENT, depth: int = 8, chunks: DataFrame | None = None, every_report: bool = True) -> DataFrame:
    """Code 4 as every report sees it: the earliest hop of each client, with the number of the ``report``.

    ``rows`` are owned transactions at terminals; reports from ``since`` to
    before ``until`` see them.  Each row looks back at ``depth`` others, which
    nearly always hold its predecessor in every report.  Passports where they do
    not are replayed for each report.  Without ``every_report``, a hop is named
    only where it becomes the earliest, not again in the reports after that.
    """
    client = ["passport", "fio", "phone"]
    pairs = stored_table(rules.city_hops_by_report(rows, gap, depth, chunks), "hops")
    hops = pairs.where("settled").select(*client, "event_dt", "since", "until")
    if not pairs.where("not settled").isEmpty():
        open_keys = pairs.where("not settled").select(F.col("passport").alias("_key")).distinct()
        replayed = rows.join(open_keys, F.col("passport_num").eqNullSafe(F.col("_key")), "left_semi").withColumn(
            "report", F.explode(F.sequence("since", F.col("until") - 1)))
        replayed = replayed.withColumn("sequence", F.concat(F.col("report").cast("string"), F.coalesce(F.concat(F.lit("="), "passport_num"), F.lit(""))))
        hops = hops.unionByName(rules.fraud_city_hop(replayed, gap, key="sequence", keep=["report"], order=rules.ID_ORDER).select(
            *client, "event_dt", F.col("report").alias("since"), (F.col("report") + 1).alias("until")))
    # A client has one time at most for each pair of reports, however many hops.
    spans = hops.groupBy(*client, "since", "until").agg(F.min("event_dt").alias("event_dt")).groupBy(*client).agg(
        F.collect_list(F.struct("event_dt", "since", "until")).alias("_spans"))
    turns = F.array_sort(F.array_distinct(F.concat("_spans.since", "_spans.until")))
    at = spans.withColumn("_turns", turns).select(*client, "_spans", "_turns", F.posexplode("_turns").alias("_i", "_turn"))
    seen = F.filter("_spans", lambda s: (s["since"] <= F.col("_turn")) & (s["until"] > F.col("_turn")))
    last = F.get("_turns", F.col("_i") + 1) - 1
    report = F.explode(F.sequence("_turn", last)) if every_report else F.col("_turn")
    earliest = at.withColumn("event_dt", F.array_min(F.transform(seen, lambda s: s["event_dt"]))).where("event_dt is not null")
    return rules.tag_events(earliest.select("event_dt", *client, report.alias("report")), 4, "event_dt", "passport", keep=["report"])


def near_new_rows(rows: DataFrame, new: DataFrame, key: str, depth: int) -> DataFrame:
    """For every report, its new rows and at least ``depth`` rows on either side of each, from whole days.

    ``rows`` have the ``run`` that stored them and ``new`` the ``report`` that
    sees them first; a report sees the rows of runs up to its own.  Returns
    rows with ``report`` and ``sequence``, which tells keys and reports apart.
    Neighbours of a new row are exact; those of other rows may be missing.

    The days to look at are found from row counts per key, day and run, so the
    rows of a key that is active every day are not repeated for every report.
    """
    day = F.coalesce(F.unix_date(F.to_date("trans_date")).cast("long"), F.lit(1 << 40))  # no date: after all others
    fresh = new.groupBy(F.col(key).alias("_key")).agg(F.collect_set(F.struct(day.alias("day"), "report")).alias("_new"))
    counts = rows.groupBy(F.col(key).alias("_held_key"), day.alias("day"), "run").agg(F.count(F.lit(1)).alias("n"))
    held = counts.groupBy("_held_key").agg(F.collect_list(F.struct("day", "run", "n")).alias("_held"))

    def nearest(t: Column, side: int) -> Column:
        """The next days with rows on one side of a day, up to the first that has enough by itself."""
        seen = F.filter("_held", lambda e: ((e["day"] - t["day"]) * side > 0) & (e["run"] <= t["report"]))
        away = F.array_sort(F.array_distinct(F.transform(seen, lambda e: (e["day"] - t["day"]) * side)))
        enough = F.array_min(F.transform(F.filter(seen, lambda e: e["n"] >= depth), lambda e: (e["day"] - t["day"]) * side))
        return F.transform(F.filter(F.slice(away, 1, depth), lambda d: F.coalesce(d <= enough, F.lit(True))), lambda d: t["day"] + d * side)

    days = F.transform("_new", lambda t: F.transform(
        F.concat(F.array(t["day"]), nearest(t, -1), nearest(t, 1)), lambda d: F.struct(d.alias("day"), t["report"].alias("report"))))
    wanted = fresh.join(held, F.col("_key").eqNullSafe(F.col("_held_key"))).select("_key", F.explode(F.array_distinct(F.flatten(days))).alias("_at"))
    wanted = stored_table(wanted.select("_key", F.col("_at.day").alias("_day"), F.col("_at.report").alias("report")), "days")
    return rows.join(wanted, rows[key].eqNullSafe(wanted["_key"]) & (day == F.col("_day")) & (F.col("run") <= F.col("report"))).withColumn(
        "sequence", F.concat("report", F.coalesce(F.concat(F.lit("="), "_key"), F.lit("")))).drop("_key", "_day")


def unreported(hits: DataFrame, report: DataFrame) -> DataFrame:
    """Hits with no equal stored row on all six hit columns (nulls equal); duplicates kept."""
    stored = report.select(*[F.col(c).alias(f"_r_{c}") for c in HIT_COLUMNS]).distinct()
    cond = None
    for c in HIT_COLUMNS:
        e = hits[c].eqNullSafe(stored[f"_r_{c}"])
        cond = e if cond is None else cond & e
    return hits.join(stored, cond, "left_anti")


def seed_problems(holders: DataFrame, accounts: DataFrame, cards: DataFrame) -> bool:
    """True when the seed breaks a key, reference or length rule (one aggregate per table)."""
    def key_bad(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().where(F.col(key).isNull() | (F.col("count") > 1)).select(F.lit(1).alias("x"))

    def long_bad(df: DataFrame, lengths: dict[str, int]) -> DataFrame:
        cond = None
        for c, n in lengths.items():
            e = F.coalesce(text_length(c) > n, F.lit(False))
            cond = e if cond is None else cond | e
        return df.where(cond).select(F.lit(1).alias("x"))

    def orphan(child: DataFrame, ccol: str, parent: DataFrame, pcol: str) -> DataFrame:
        keys = parent.select(F.col(pcol).alias("_pk")).distinct()
        return child.where(F.col(ccol).isNotNull()).join(keys, F.col(ccol) == F.col("_pk"), "left_anti").select(
            F.lit(1).alias("x"))

    checks = [
        key_bad(holders, "client_id"), key_bad(accounts, "account_num"), key_bad(cards, "card_num"),
        orphan(accounts, "client", holders, "client_id"), orphan(cards, "account_num", accounts, "account_num"),
        long_bad(holders, {"client_id": 8, "last_name": 128, "first_name": 128, "patrinymic": 128,
                           "passport_num": 11, "phone": 16}),
        long_bad(accounts, {"account_num": 20, "client": 8}),
        long_bad(cards, {"card_num": 19, "account_num": 20}),
    ]
    any_bad = checks[0]
    for c in checks[1:]:
        any_bad = any_bad.unionByName(c)
    return any_bad.limit(1).count() > 0
