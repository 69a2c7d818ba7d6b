"""Jobs that run the warehouse: the daily batch, its restart, the report and single-day steps.

Each job takes ``(spark, folder)`` with the input tables in ``folder`` and
keeps its warehouse in a new folder under the session's shared storage
(``spark.checkpoint.dir``).  The feed tables stand in for the landing area.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators import rules
from cardwarden.operators.owners import blacklist_listing, card_profiles, current_rows
from cardwarden.plans import fraud
from cardwarden.plans import loads as L
from cardwarden.plans.tables import Inputs, read_inputs, read_table, stored
from cardwarden.plans.warehouse import Stop, Warehouse
from cardwarden.schemas import HIT_COLUMNS, REPORT_COLUMNS
from cardwarden.session import fresh_dir
from cardwarden.sources import feeds
from cardwarden.sources.delivered import feed_rows, sheets, with_problem


def run_dates(inputs: Inputs) -> list[dt.date]:
    """Distinct file dates of all routed files, ascending (file metadata only)."""
    routed = feeds.route_feed_files(inputs.txn_feed, inputs.terminal_snapshots, inputs.blacklist_feed)
    return sorted({r["file_date"] for r in routed.select("file_date").distinct().collect()})


def default_seed_ts(days: list[dt.date]) -> dt.datetime:
    """Seed load time: midnight of the first delivery day."""
    d = days[0] if days else dt.date(1900, 1, 1)
    return dt.datetime(d.year, d.month, d.day)


def run_delivery(w: Warehouse, inputs: Inputs, gap: str = rules.COMPONENT, settled: Sequence[L.FileVerdict] = (),
                 delivered: DataFrame | None = None) -> None:
    """Load and report a delivery of one or more days on top of what the warehouse holds.

    The first delivery creates the warehouse and loads the seed.  Files judged
    before are skipped, so a repeated call resumes after a stop.  ``settled``
    and ``delivered`` are those of :meth:`Warehouse.load`.
    """
    w.init()
    if not w.store.marks("seed"):
        days = run_dates(inputs) or [v.file_date for v in settled]
        if not w.load_seed(inputs.holders, inputs.accounts, inputs.cards, default_seed_ts(sorted({*days, *(v.file_date for v in settled)}))):
            raise ValueError("the seed dimensions break a key, reference or length rule")
    w.load({feed: inputs.of(feed) for feed in feeds.FEEDS}, w.dimension("dim_cards"), settled, delivered)
    w.write_reports(gap)
    w.write_freshness_table()


def _finished_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    w = Warehouse(spark, fresh_dir(spark, "daily-batch"))
    run_delivery(w, read_inputs(spark, folder))
    return w


def daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The report after running every delivery day through the warehouse."""
    return _finished_warehouse(spark, folder).report().select(*REPORT_COLUMNS)


def record_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Last load time per warehouse table after the daily runs."""
    return _finished_warehouse(spark, folder).freshness()


def publish_warehouse_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Open the warehouse's tables to SQL after the daily runs; returns each table's columns and row count."""
    counts = [
        spark.table(name).agg(F.count("*").alias("rows")).select(
            F.lit(name).alias("table_name"), F.array(*[F.lit(c) for c in sorted(spark.table(name).columns)]).alias("columns"), "rows")
        for name in _finished_warehouse(spark, folder).publish()
    ]
    return reduce(DataFrame.unionByName, counts)


def current_hits(w: Warehouse, gap: str = rules.COMPONENT) -> DataFrame:
    """All hits of the five rules on the warehouse as it stands, reported or not."""
    profiles = card_profiles(w.dimension("dim_cards"), w.dimension("dim_accounts"), w.dimension("dim_clients"),
                             blacklist_listing(w.blacklist()))
    return fraud.fraud_hits(fraud.RuleInputs(w.fact(), profiles, current_rows(w.terminal_history()), w.card_count(), unique_ids=True), gap)


def reconcile(report: DataFrame, hits: DataFrame) -> DataFrame:
    """Distinct hits that only one side has: ``outdated`` (reported only) or ``unreported``; nulls are equal."""
    sides = report.select(*HIT_COLUMNS, "report_dt", F.lit(True).alias("_reported")).unionByName(
        hits.select(*HIT_COLUMNS, F.lit(None).cast("timestamp_ntz").alias("report_dt"), F.lit(False).alias("_reported")))
    per_hit = sides.groupBy(*HIT_COLUMNS).agg(
        F.bool_or("_reported").alias("_reported"), F.bool_and("_reported").alias("_only"), F.min("report_dt").alias("first_report_dt"))
    return per_hit.where(F.col("_only") | ~F.col("_reported")).select(
        *HIT_COLUMNS, F.when(F.col("_only"), F.lit("outdated")).otherwise(F.lit("unreported")).alias("status"), "first_report_dt")


def reconcile_fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    """Where the accumulated report and a fresh run of the rules disagree, after the daily runs."""
    w = _finished_warehouse(spark, folder)
    return reconcile(w.report(), current_hits(w))


def decoded(delivered: DataFrame) -> tuple[dict[str, DataFrame], list[L.FileVerdict]]:
    """The feed rows of delivered files, decoded once and kept as tables, and the verdicts of files without rows."""
    settled, rows = [], {}
    for feed in feeds.FEEDS:
        files = with_problem(sheets(delivered, feed), feed)
        rows[feed] = stored(feed_rows(files, feed), f"delivered-{feed}")
        filled = rows[feed].select("file_name").distinct().withColumn("_filled", F.lit(True))
        # One row per file.
        for f in files.select("file_name", "file_date", "problem").join(filled, "file_name", "left").where("_filled is null").collect():
            settled.append(L.FileVerdict(f["file_name"], feed, f["file_date"], f["problem"] is None, f["problem"]))
    return rows, settled


def run_files(w: Warehouse, delivered: DataFrame, holders: DataFrame, accounts: DataFrame, cards: DataFrame) -> None:
    """Load and report delivered files (``file_name``, ``content``), each once.

    Accepted files go to the warehouse's ``archive``, rejected ones to its ``quarantine``.
    """
    rows, settled = decoded(delivered)
    run_delivery(w, Inputs(holders, accounts, cards, *(rows[feed] for feed in feeds.FEEDS)), settled=settled, delivered=delivered)


def run_delivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """The report after the daily runs over the delivered text files and workbooks."""
    w = Warehouse(spark, fresh_dir(spark, "delivered"))
    run_files(w, *[read_table(spark, folder, name) for name in ("delivered_files", "holders", "accounts", "cards")])
    return w.report().select(*REPORT_COLUMNS)


def load_later_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """The report after the daily runs and a later delivery of files onto the filled warehouse."""
    w = _finished_warehouse(spark, folder)
    run_files(w, *[read_table(spark, folder, name) for name in ("delivered_files", "holders", "accounts", "cards")])
    return w.report().select(*REPORT_COLUMNS)


def run_with_stops(spark: SparkSession, inputs: Inputs, points: list[str]) -> Warehouse:
    """Run a delivery, stopped once at each of ``points`` and restarted until done."""
    root, pending = fresh_dir(spark, "resume"), list(points)

    def stop(point: str) -> None:
        if point in pending:
            pending.remove(point)
            if point.endswith(":before-write"):
                # A write cut short: some rows in the partition of the first run.
                spark.range(3).selectExpr("id AS trans_id").write.parquet(f"{root}/{point.split(':')[0]}/run=000001-{run_dates(inputs)[0]}")
            raise Stop(point)

    while True:
        try:
            run_delivery(Warehouse(spark, root, stop_hook=stop), inputs)
            break
        except Stop:
            continue
    if pending:
        raise ValueError(f"the run never came to {pending}")
    return Warehouse(spark, root)


def resume_daily_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The daily batch stopped inside a write, after a load and before its report is finished; returns the report."""
    inputs = read_inputs(spark, folder)
    points = ["fact_transactions:before-write", "load-000001:marked", "report:written"] if run_dates(inputs) else []
    return run_with_stops(spark, inputs, points).report().select(*REPORT_COLUMNS)


def init_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Create the typed empty tables; returns one row per table with its column count."""
    w = Warehouse(spark, fresh_dir(spark, "init"))
    w.init()
    w.init()
    rows = [(name, len(schema.fields), w.store.exists(name, "_empty")) for name, schema in w.TABLES.items()]
    return spark.createDataFrame(rows, "table_name string, columns int, created boolean")


def load_seed_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Load the master tables once as open versions; one row per loaded key."""
    inputs = read_inputs(spark, folder)
    w = Warehouse(spark, fresh_dir(spark, "seed"))
    w.init()
    w.load_seed(inputs.holders, inputs.accounts, inputs.cards, default_seed_ts(run_dates(inputs)))
    w.load_seed(inputs.holders, inputs.accounts, inputs.cards, default_seed_ts(run_dates(inputs)))
    hist = ["effective_from", "effective_to", "deleted_flg"]
    return (
        w.dimension("dim_clients").select(F.lit("clients").alias("dimension"), F.col("client_id").alias("business_key"), *hist)
        .unionByName(w.dimension("dim_accounts").select(F.lit("accounts").alias("dimension"),
                                                          F.col("account_num").alias("business_key"), *hist))
        .unionByName(w.dimension("dim_cards").select(F.lit("cards").alias("dimension"),
                                                       F.col("card_num").alias("business_key"), *hist))
    )


def default_report_ts(inputs: Inputs) -> dt.datetime:
    """End (23:59:59) of the last delivery day."""
    d = run_dates(inputs)[-1]
    return dt.datetime(d.year, d.month, d.day, 23, 59, 59)


def report_run(spark: SparkSession, folder: str, gap: str, report_ts: dt.datetime | None = None) -> DataFrame:
    inputs = read_inputs(spark, folder)
    ts = report_ts or default_report_ts(inputs)
    w = Warehouse(spark, fresh_dir(spark, "report"))
    w.append_report(fraud.fraud_hits(fraud.rule_inputs(inputs, keep=True), gap=gap), ts)
    w.write_freshness_table()
    return w.report().select(*REPORT_COLUMNS)


def fraud_report(spark: SparkSession, folder: str) -> DataFrame:
    return report_run(spark, folder, rules.COMPONENT)


def fraud_report_elapsed(spark: SparkSession, folder: str) -> DataFrame:
    return report_run(spark, folder, rules.ELAPSED)


def _last_file_date(df: DataFrame, feed: str) -> dt.date | None:
    return feeds.routed(df, feed).agg(F.max("file_date")).first()[0]


def _last_day_alone(spark: SparkSession, folder: str, feed: str, day: dt.date | None) -> tuple[Warehouse, DataFrame, list[L.FileVerdict]]:
    """A warehouse with the feed's files before ``day`` (default: the last), which then takes in the file of that day."""
    inputs = read_inputs(spark, folder)
    day = day or _last_file_date(inputs.of(feed), feed)
    w = Warehouse(spark, fresh_dir(spark, "one-day"))
    dated = feeds.routed(inputs.of(feed), feed)
    w.load({feed: dated.where(F.col("file_date") < F.lit(day)).drop("file_date")}, inputs.cards)
    rows = dated.where(F.col("file_date") == F.lit(day)).drop("file_date")
    return w, rows, w.load({feed: rows}, inputs.cards)


def merge_terminal_snapshot(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The stored history of earlier snapshots after the daily merge of the one dated ``day``."""
    return _last_day_alone(spark, folder, feeds.TERMINALS, day)[0].terminal_history()


def append_transaction_file(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Judge the transaction file dated ``day`` against the fact of the earlier files, and append it."""
    w, rows, verdicts = _last_day_alone(spark, folder, feeds.TRANSACTIONS, day)
    n, total = rows.count(), w.fact().count()
    return spark.createDataFrame(
        [(v.file_name, "accepted" if v.accepted else "rejected", n, n if v.accepted else 0, total) for v in verdicts],
        "file_name string, verdict string, rows_in_file bigint, rows_appended bigint, fact_rows bigint")


def append_blacklist_file(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """Passports that the blacklist file dated ``day`` adds to the blacklist of the earlier files."""
    w, _, verdicts = _last_day_alone(spark, folder, feeds.BLACKLIST, day)
    newest = sorted(w.files())[-1:] if verdicts else []
    return w.blacklist(by_run=True).where(F.col("run").isin(newest)).select("passport_num", "entry_dt")
