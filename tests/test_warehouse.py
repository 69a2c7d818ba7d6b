"""Warehouse behaviour on small made-up inputs: reruns, restarts, null-safe report matching."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from cardwarden.functions.columns import parse_amount
from cardwarden.operators.validation import check_types
from cardwarden.plans.warehouse import Stop, Warehouse
from cardwarden.schemas import BLACKLIST_FEED, HIT, REPORT, TERMINAL_FEED, TXN_FEED
from cardwarden.sources import feeds
from cardwarden.sources.files import read_transaction_files
from tests.conftest import spark_rows

TS = dt.datetime(2025, 3, 2, 23, 59, 59)


def _hits(spark):
    # Made-up hits: one repeated, one with a null phone.
    rows = [
        (dt.datetime(2025, 3, 1, 10), "0001 000001", "Ivanov Ivan", None, 2, "x"),
        (dt.datetime(2025, 3, 1, 10), "0001 000001", "Ivanov Ivan", None, 2, "x"),
        (dt.datetime(2025, 3, 1, 11), "0001 000002", "Petrov Petr", "+7 900 000-00-00", 1, "y"),
    ]
    return spark.createDataFrame(rows, HIT)


def test_report_rerun_appends_nothing_and_keeps_run_duplicates(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    w.init()
    w.append_report(_hits(spark), TS)
    first = spark_rows(w.report())
    assert len(first) == 3
    w.append_report(_hits(spark), TS)
    w.append_report(_hits(spark), TS + dt.timedelta(days=1))
    assert spark_rows(w.report()) == first
    assert w.report().where(F.col("report_dt") != F.lit(TS)).count() == 0
    fresh = {r["table_name"]: r["last_update"] for r in w.freshness().collect()}
    assert fresh[REPORT] == TS + dt.timedelta(days=1)
    assert fresh["DWH_FACT_TRANSACTIONS"] == dt.datetime(1900, 1, 1)


def test_interrupted_write_leaves_nothing_visible(spark):
    root = tempfile.mkdtemp(prefix="wh-")

    def stop(point):
        if point == "report:written":
            raise Stop(point)

    w = Warehouse(spark, root, stop_hook=stop)
    w.init()
    try:
        w.append_report(_hits(spark), TS)
    except Stop:
        pass
    assert Warehouse(spark, root).report().count() == 0
    Warehouse(spark, root).append_report(_hits(spark), TS)
    assert Warehouse(spark, root).report().count() == 3


def test_two_reports_on_one_day_keep_both_runs_hits(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    w.init()
    hits = _hits(spark)
    w.append_report(hits.where("event_code = 1"), TS - dt.timedelta(hours=3))
    w.append_report(hits, TS)
    assert w.report().count() == 3
    assert w.report().where(F.col("report_dt") == F.lit(TS)).count() == 2


def _transactions(spark, name, ids):
    # Made-up card operations.
    rows = [(i, "2025-03-01 10:00:00", "1111 1111 1111 1111", "PAYMENT", "10,00", "SUCCESS", "A0001", name) for i in ids]
    return spark.createDataFrame(rows, TXN_FEED)


def test_files_that_arrive_late_neither_repeat_keys_nor_get_lost(spark):
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    cards = spark.createDataFrame([("1111 1111 1111 1111",)], "card_num string")

    def reason(feed, rows):
        (verdict,) = w.load({feed: rows}, cards)
        return verdict.reason

    names = {feeds.TRANSACTIONS: "transactions_{}.txt", feeds.TERMINALS: "terminals_{}.xlsx", feeds.BLACKLIST: "passport_blacklist_{}.xlsx"}
    second, first = "02032025", "01032025"
    assert reason(feeds.TRANSACTIONS, _transactions(spark, names[feeds.TRANSACTIONS].format(second), [1, 2])) is None
    assert reason(feeds.TRANSACTIONS, _transactions(spark, names[feeds.TRANSACTIONS].format(first), [2, 3])) == "duplicate_key"
    assert sorted(r[0] for r in w.fact().select("trans_id").collect()) == [1, 2]
    for day, want in ((second, None), (first, "out_of_order")):
        rows = spark.createDataFrame([("A0001", "ATM", "City", "Street", names[feeds.TERMINALS].format(day))], TERMINAL_FEED)
        assert reason(feeds.TERMINALS, rows) == want
        assert w.load({feeds.TERMINALS: rows}, cards) == []
    for day in (second, first):
        rows = [("0001 000001", dt.datetime(2025, 3, 1), names[feeds.BLACKLIST].format(day))]
        assert reason(feeds.BLACKLIST, spark.createDataFrame(rows, BLACKLIST_FEED)) is None
    assert w.blacklist().count() == 1
    fresh = {r["table_name"]: r["last_update"] for r in w.freshness().collect()}
    assert fresh["DWH_FACT_TRANSACTIONS"] == fresh["DWH_DIM_TERMINALS_HIST"] == dt.datetime(2025, 3, 2)


def test_blacklist_files_that_repeat_passports_depend_on_each_other(spark):
    # Made-up files: the second repeats a passport that only it lists, the third one that only the rejected second
    # listed before, the fourth one that the first stored.
    days = {1: ["a"], 2: ["b", "b"], 3: ["b", "b", "c"], 4: ["a", "a", "c"], 5: ["c", "c", "d", None]}
    rows = [(p, dt.datetime(2025, 3, d), f"passport_blacklist_0{d}032025.xlsx") for d, listed in days.items() for p in listed]
    w = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    feed = spark.createDataFrame(rows, BLACKLIST_FEED)
    assert [v.accepted for v in w.load({feeds.BLACKLIST: feed}, feed)] == [True, False, False, True, True]
    assert spark_rows(w.blacklist().select("passport_num")) == [("a",), ("c",), ("d",)]


@pytest.mark.parametrize("text,ok", [("2025-02-28 23:59:59", True), ("2025-02-30 10:00:00", False), ("2025-02-28 25:00:00", False),
                                     ("2025-02-28 10:00:00\n", False)])
def test_times_must_exist(spark, text, ok):
    got = check_types(spark.createDataFrame([(text, "f")], "t string, file_name string"), "x", timestamps=["t"])
    assert got.isEmpty() == ok


def test_final_line_breaks_are_not_ignored(spark):
    rows = spark.createDataFrame([("15\n", "transactions_01032025.txt\n"), ("15", "transactions_01032025.txt")], "amount string, file_name string")
    assert [r[0] for r in rows.select(parse_amount("amount").isNotNull()).collect()] == [False, True]
    assert feeds.routed(rows, feeds.TRANSACTIONS).count() == 1


def test_text_files_are_read_by_column_name(spark, tmp_path):
    # Two made-up deliveries with their columns in different orders, one with an extra column.
    (tmp_path / "a.txt").write_text("transaction_id;transaction_date;amount;card_num;oper_type;oper_result;terminal\n1;2025-03-01 10:00:00;5,00;card;PAYMENT;SUCCESS;A1\n")
    (tmp_path / "b.txt").write_text("card_num;extra;terminal;oper_type;oper_result;amount;transaction_date;transaction_id\r\ncard;x;A1;PAYMENT;SUCCESS;5,00;2025-03-01 10:00:00;2\r\n")
    rows = sorted(tuple(r) for r in read_transaction_files(spark, [str(tmp_path)]).collect())
    same = ("2025-03-01 10:00:00", "card", "PAYMENT", "5,00", "SUCCESS", "A1")
    assert rows == [(1, *same, "a.txt"), (2, *same, "b.txt")]
