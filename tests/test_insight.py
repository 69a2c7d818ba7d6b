"""Statements, points of compromise, linked clients and the ledger of deliveries against plain computations."""

import collections
import datetime as dt
import random
from decimal import Decimal

import duckdb

from cardwarden.operators import owners
from cardwarden.operators.rules import fraud_amount_guessing
from cardwarden.operators.sequence import running_totals
from cardwarden.plans import fraud, history, insight, loads
from cardwarden.plans.tables import read_inputs
from tests.conftest import bag, folder, spark_rows

STATEMENTS_SQL = """
SELECT account_num, row_number() OVER w AS line, trans_id, trans_date, card_num, oper_type, change, sum(change) OVER w AS total
FROM (SELECT *, CASE oper_type WHEN 'DEPOSIT' THEN amt ELSE -amt END AS change FROM fact JOIN cards USING (card_num)
      WHERE oper_result = 'SUCCESS' AND oper_type IS NOT NULL AND amt IS NOT NULL AND account_num IS NOT NULL)
WINDOW w AS (PARTITION BY account_num ORDER BY trans_date NULLS LAST, trans_id ROWS UNBOUNDED PRECEDING)
"""


def test_statements_equal_sql(spark):
    inp = read_inputs(spark, folder("sf0.001"))
    fact = history.load_transaction_files(spark, folder("sf0.001"))
    con = duckdb.connect()
    con.register("fact", fact.toArrow())
    con.register("cards", inp.cards.toArrow())
    got = spark_rows(insight.statement_lines(fact, inp.cards))
    assert got == bag(con.execute(STATEMENTS_SQL).fetchall()) != []


def test_statements_read_the_text_of_transactions_once(spark):
    inp = read_inputs(spark, folder("sf0.001"))
    fact, _ = loads.load_transaction_files(inp.txn_feed, inp.cards)
    assert fact.inputFiles() and not set(fact.inputFiles()) & set(inp.txn_feed.inputFiles())


def test_rules_share_stored_owned_transactions_where_profiles_are_many(spark, monkeypatch):
    inp = read_inputs(spark, folder("sf0.001"))
    want = spark_rows(fraud.fraud_hits(fraud.rule_inputs(inp, keep=True)))
    monkeypatch.setattr(owners, "MAX_BROADCAST_PROFILES", 0)
    ri = fraud.rule_inputs(inp, keep=True)
    assert spark_rows(fraud.fraud_hits(ri)) == want != []
    assert all("owned-transactions" in name for name in ri.owned.inputFiles())


def test_totals_of_hot_and_null_keys(spark):
    rng = random.Random(2)
    start = dt.datetime(2025, 3, 1)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.choice([None, start + dt.timedelta(minutes=rng.randrange(3000))]), i,
             Decimal(rng.randrange(-900, 900)) / 100) for i in range(3000)]
    got = running_totals(spark.createDataFrame(rows, "k string, t timestamp_ntz, i long, v decimal(16,2)"), "k", ["t", "i"], "v", "decimal(26,2)")
    want, line, total = [], collections.Counter(), collections.defaultdict(Decimal)
    for k, t, i, v in sorted(rows, key=lambda r: (r[1] is None, r[1] or start, r[2])):
        line[k] += 1
        total[k] += v
        want.append((k, t, i, v, line[k], total[k]))
    assert spark_rows(got) == bag(want)


def test_points_of_compromise(spark):
    ri = fraud.rule_inputs(read_inputs(spark, folder("sf0.001")))
    dates = [f"prev_trans_date_{i}" for i in (1, 2, 3)]
    began = {}
    for r in fraud_amount_guessing(ri.owned, keep=["card_num", *dates]).collect():
        began[r["card_num"]] = min(began.get(r["card_num"], r["event_dt"]), r["event_dt"], *(r[d] for d in dates))
    cards, exposures = collections.defaultdict(set), collections.defaultdict(list)
    for r in ri.owned.where("terminal is not null and trans_date is not null").collect():
        cards[r["terminal"]].add(r["card_num"])
        if r["card_num"] in began and r["trans_date"] < began[r["card_num"]]:
            exposures[r["terminal"]].append((r["trans_date"], r["card_num"]))
    want = []
    for t, used in cards.items():
        seen = exposures[t]
        n = len({c for _, c in seen})
        want.append((t, len(used), n, n / len(used), min(seen)[0] if seen else None, max(seen)[0] if seen else None))
    assert any(exposures.values())
    assert spark_rows(insight.compromise_points(ri)) == bag(want)


def test_clients_are_linked_through_others(spark):
    # Made-up clients: a chain of shared passports and phones, a pair, and clients without anything in common.
    chain = [(f"c{i:03d}", f"p{i // 2}", f"+7 900 000-00-{(i + 1) // 2:02d}") for i in range(60)]
    rows = [*chain, ("x1", None, "89123456789"), ("x0", "q", "+7 (912) 345-67-89"), ("y1", None, None), ("y2", None, "none"), ("y3", None, "none"), ("y4", "r", "8912")]
    got = spark_rows(insight.linked_groups(spark.createDataFrame(rows, "client_id string, passport_num string, phone string")))
    assert got == bag([(c, "c000") for c, *_ in chain] + [("x0", "x0"), ("x1", "x0")])


def test_ledger_adds_up(spark):
    d = folder("sf0.001")
    rows = insight.delivery_ledger(spark, d).collect()
    added = collections.Counter()
    for r in rows:
        added[r["feed"]] += r["added"]
        assert r["status"] == "accepted" or r["added"] == 0
        assert (r["status"] == "missing") == (r["delivered"] == 0)
    assert added == {"transactions": history.load_transaction_files(spark, d).count(), "terminals": history.load_terminal_snapshots(spark, d).count(),
                     "passport_blacklist": history.load_blacklist_files(spark, d).count()}
    assert len(rows) == 3 * len({r["day"] for r in rows}) and {r["status"] for r in rows} == {"accepted", "rejected", "missing"}
