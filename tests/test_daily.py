"""All delivery days at once give the reports that separate daily runs would give."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from cardwarden.operators import rules
from cardwarden.plans import daily, fraud
from cardwarden.plans.tables import Inputs, read_inputs
from cardwarden.plans.warehouse import Stop, Warehouse, first_guesses, first_hops
from cardwarden.schemas import BLACKLIST_FEED, HIT_COLUMNS, REPORT_COLUMNS, TERMINAL_FEED, TXN_FEED
from cardwarden.session import fresh_dir
from cardwarden.sources import feeds
from tests.conftest import bag, duck, folder, spark_rows


def first_days(inputs: Inputs, n: int) -> Inputs:
    """The inputs with only the files of the first ``n`` delivery days."""
    last = daily.run_dates(inputs)[n - 1]
    cut = {name: feeds.routed(getattr(inputs, name), feed).where(F.col("file_date") <= F.lit(last)).drop("file_date")
           for name, feed in (("txn_feed", feeds.TRANSACTIONS), ("terminal_snapshots", feeds.TERMINALS), ("blacklist_feed", feeds.BLACKLIST))}
    return Inputs(inputs.holders, inputs.accounts, inputs.cards, **cut)


def replay(con: duckdb.DuckDBPyConnection, w: Warehouse, days: list[dt.date]) -> list[tuple]:
    """The report by one SQL run of all rules per day over the feeds as stored by that day."""
    loaded_on = F.substring("run", 8, 10).alias("loaded_on")
    fact = w.fact(by_run=True).select("trans_id", loaded_on).toPandas()
    listed = w.blacklist(by_run=True).select("passport_num", "entry_dt", loaded_on).toPandas()
    history = w.terminal_history().withColumn("effective_to", F.least("effective_to", F.lit(dt.datetime(2200, 1, 1)).cast("timestamp_ntz"))).toPandas()
    for name, frame in (("fact", fact), ("listed", listed), ("history", history)):
        con.register(f"{name}_frame", frame)
        con.execute(f"CREATE TEMP TABLE {name} AS SELECT * FROM {name}_frame")
    con.execute("CREATE TABLE all_txns AS SELECT * FROM txn_feed")
    report, seen = [], set()
    failed = {r["file_date"] for r in w.verdicts().where("verdict = 'rejected'").collect()}
    for day in days:
        if day in failed:
            continue
        con.execute(f"""CREATE OR REPLACE TEMP VIEW txn_feed AS SELECT t.* FROM all_txns t JOIN fact f ON t.transaction_id = f.trans_id
            AND t.file_name = strftime(f.loaded_on::DATE, 'transactions_%d%m%Y.txt') WHERE f.loaded_on::DATE <= DATE '{day}'""")
        con.execute(f"""CREATE OR REPLACE TEMP VIEW blacklist_feed AS SELECT passport_num AS passport, entry_dt::TIMESTAMP AS date,
            'passport_blacklist_01012025.xlsx' AS file_name FROM listed WHERE loaded_on::DATE <= DATE '{day}'""")
        con.execute(f"""CREATE OR REPLACE TEMP VIEW terminal_snapshots AS SELECT terminal_id, terminal_type, terminal_city, terminal_address,
            'terminals_01012025.xlsx' AS file_name FROM history
            WHERE deleted_flg = 0 AND TIMESTAMP '{day}' BETWEEN effective_from AND effective_to""")
        hits = con.execute(f"SELECT {', '.join(HIT_COLUMNS)} FROM ({fraud.FRAUD_HITS_SQL}) q").fetchall()
        report += [(*h, dt.datetime.combine(day, dt.time(23, 59, 59))) for h in hits if h not in seen]
        seen.update(hits)
    return bag(report)


def test_batch_report_equals_daily_replay(spark):
    inputs = first_days(read_inputs(spark, folder("sf0.001")), 12)
    w = Warehouse(spark, fresh_dir(spark, "all-days"))
    daily.run_delivery(w, inputs)
    got = spark_rows(w.report().select(*REPORT_COLUMNS))
    assert len({row[-1] for row in got}) > 3
    assert got == replay(duck(folder("sf0.001")), w, daily.run_dates(inputs))


TABLES = ("report", "fact", "terminal_history", "blacklist", "freshness", "verdicts")


def test_restarted_runs_end_with_the_same_warehouse(spark):
    inputs = first_days(read_inputs(spark, folder("sf0.001")), 4)
    whole = Warehouse(spark, fresh_dir(spark, "whole"))
    daily.run_delivery(whole, inputs)
    restarted = daily.run_with_stops(spark, inputs, [
        "fact_transactions:before-write", "fact_blacklist:written", "load-000001:before-mark", "load-000001:marked", "report:written"])
    for table in TABLES:
        assert spark_rows(getattr(restarted, table)()) == spark_rows(getattr(whole, table)()) != [], table


def made_up_days(spark, masters: Inputs) -> Inputs:
    """Three made-up days: an id sent again, a passport listed again, a terminal that leaves, returns and moves."""
    card = masters.cards.join(masters.accounts, "account_num").join(masters.holders, F.col("client") == F.col("client_id")).where(
        "passport_num is not null").orderBy("card_num").select("card_num", "passport_num").first()

    def txn(i, day, time, amount, result, terminal, file_day):
        return (i, f"2025-06-0{day} {time}", card["card_num"], "PAYMENT", amount, result, terminal, f"transactions_0{file_day}062025.txt")

    txns = [txn(1, 1, "10:00:00", "90,00", "REJECT", "A0001", 1), txn(2, 1, "10:05:00", "80,00", "REJECT", "P0001", 1),
            txn(4, 1, "10:15:00", "60,00", "SUCCESS", "A0001", 1),
            txn(3, 1, "10:10:00", "70,00", "REJECT", "A0001", 2), txn(5, 2, "09:00:00", "5,00", "SUCCESS", "P0001", 2),
            txn(5, 2, "09:00:00", "5,00", "SUCCESS", "P0001", 3), txn(6, 3, "09:00:00", "5,00", "SUCCESS", "P0001", 3),
            txn(7, 4, "09:00:00", "5,00", "SUCCESS", "P0001", 4)]
    places = {1: [("A0001", "Omsk"), ("P0001", "Tomsk")], 2: [("A0001", "Omsk")], 3: [("A0001", "Omsk"), ("P0001", "Tomsk")], 4: [("A0001", "Perm"), ("P0001", "Tomsk")]}
    terminals = [(t, "ATM", city, "Street", f"terminals_0{day}062025.xlsx") for day, rows in places.items() for t, city in rows]
    passports = [(card["passport_num"], dt.datetime(2025, 6, d), f"passport_blacklist_0{day}062025.xlsx") for day, d in ((1, 2), (2, 2), (2, 1), (4, 3))]
    return Inputs(masters.holders, masters.accounts, masters.cards, spark.createDataFrame(txns, TXN_FEED),
                  spark.createDataFrame(terminals, TERMINAL_FEED), spark.createDataFrame(passports, BLACKLIST_FEED))


def test_a_report_cut_short_goes_on_from_the_hits_it_had_found(spark, monkeypatch):
    inputs = made_up_days(spark, read_inputs(spark, folder("sf0.001")))

    def stop(point: str) -> None:
        if point == "report:written":
            raise Stop(point)

    root = fresh_dir(spark, "cut-short")
    with pytest.raises(Stop):
        daily.run_delivery(Warehouse(spark, root, stop_hook=stop), inputs)
    with monkeypatch.context() as m:
        m.setattr(Warehouse, "first_hits", lambda *_: pytest.fail("looked for the hits again"))
        daily.run_delivery(Warehouse(spark, root), inputs)
    whole = Warehouse(spark, fresh_dir(spark, "whole"))
    daily.run_delivery(whole, inputs)
    assert spark_rows(Warehouse(spark, root).report()) == spark_rows(whole.report()) != []


def test_deliveries_in_a_row_equal_one_joint_delivery(spark):
    inputs = made_up_days(spark, read_inputs(spark, folder("sf0.001")))
    joint, apart = (Warehouse(spark, fresh_dir(spark, name)) for name in ("joint", "apart"))
    daily.run_delivery(joint, inputs)
    for days in ("0[12]", "0[123]", "03", "04"):  # the second delivery brings old files again
        part = {name: getattr(inputs, name).where(F.col("file_name").rlike(f"_{days}062025")) for name in ("txn_feed", "terminal_snapshots", "blacklist_feed")}
        daily.run_delivery(apart, Inputs(inputs.holders, inputs.accounts, inputs.cards, **part))
    for table in TABLES:
        assert spark_rows(getattr(apart, table)()) == spark_rows(getattr(joint, table)()) != [], table
    verdicts = {r["file_name"]: r["reason"] for r in joint.verdicts().where("verdict = 'rejected'").collect()}
    assert verdicts == {"transactions_03062025.txt": "duplicate_key"}
    assert joint.terminal_history().where("terminal_id = 'P0001'").count() == 3
    assert {r["event_code"] for r in joint.report().collect()} >= {1, 5}


@pytest.mark.parametrize("depth", [1, 8])
def test_hops_of_all_reports_equal_a_replay_of_each(spark, depth):
    """Made-up rows that some reports see and others do not; null passports and times included."""
    draw, rows = random.Random(7), []
    for i in range(240):
        since = draw.randrange(6)
        at = None if i % 40 == 0 else dt.datetime(2025, 6, 1 + i % 5, draw.randrange(24), draw.randrange(60))
        person = draw.choice(["A", "B", "C", "D", "E", None])
        rows.append((at, i, f"card {person}", "PAYMENT", 1, "SUCCESS", "T", "ATM", draw.choice(["Omsk", "Perm", None]), "Street", person,
                     f"name {draw.randrange(2)}", None, since, draw.choice([6, draw.randint(since + 1, 6)])))
    placed = spark.createDataFrame(rows, """trans_date timestamp_ntz, trans_id long, card_num string, oper_type string, amt int, oper_result string,
        terminal string, terminal_type string, terminal_city string, terminal_address string, passport_num string, fio string, phone string,
        since int, until int""")
    expected = []
    for report in range(6):
        hops = rules.fraud_city_hop(placed.where(F.lit(report).between(F.col("since"), F.col("until") - 1)))
        expected += [(*r, report) for r in hops.select(*HIT_COLUMNS).collect()]
    assert spark_rows(first_hops(placed, depth=depth).select(*HIT_COLUMNS, "report")) == bag(expected) != []


@pytest.mark.parametrize("depth", [3, 8])
def test_guesses_of_all_reports_equal_a_replay_of_each(spark, depth):
    """Made-up attempts, many of them stored late; some were stored before the first report."""
    draw, rows = random.Random(11), []
    for i in range(900):
        at = None if i % 90 == 0 else dt.datetime(2025, 6, 1) + dt.timedelta(minutes=7 * (i // 3))
        rows.append((at, i, f"card {draw.randrange(3)}", draw.choice(["PAYMENT", "WITHDRAW"]), 1000 - i + draw.randrange(5),
                     "SUCCESS" if draw.random() < 0.25 else "REJECT", "T", draw.choice([-1, 0, 1, 1, 1, 2, 3])))
    txns = spark.createDataFrame(rows, "trans_date timestamp_ntz, trans_id long, card_num string, oper_type string, amt int, oper_result string, terminal string, since int")
    profiles = spark.createDataFrame([(f"card {k}", f"passport {k}", f"name {k}", None) for k in range(2)], "card_num string, passport_num string, fio string, phone string")
    seen, expected = [], set()
    for report in range(-1, 4):  # what is seen before the first report is not new
        hits = rules.fraud_amount_guessing(txns.where(F.col("since") <= report).join(profiles, "card_num")).select(*HIT_COLUMNS)
        seen.append({tuple(r) for r in hits.collect()})
        expected |= {(*h, report) for h in seen[-1] - set().union(*seen[:-1]) if report >= 0}
    got = first_guesses(txns, profiles, depth=depth).groupBy(*HIT_COLUMNS).agg(F.min("report"))
    assert [r for r in spark_rows(got) if r[:-1] not in seen[0]] == bag(expected) != []
