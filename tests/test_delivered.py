"""Delivered text files and workbooks: reading, whole-file problems and the daily run (all files made up for the test)."""

import datetime as dt
import os
import tempfile
import time

from cardwarden.plans import daily, fraud
from cardwarden.plans.tables import read_inputs
from cardwarden.schemas import HIT, REPORT_ROW
from tests.conftest import bag, folder, spark_rows
from tests.test_sources import _workbook

HEADER = "transaction_id;transaction_date;card_num;oper_type;amount;oper_result;terminal"


def _folder(texts=(), books=()):
    d = tempfile.mkdtemp(prefix="delivered-")
    for name, content in texts:
        with open(os.path.join(d, name), "wb") as f:
            f.write(content)
    for name, rows in books:
        _workbook(os.path.join(d, name), rows)
    return d


def test_reconcile(spark):
    at, later = dt.datetime(2025, 3, 1, 10), dt.datetime(2025, 3, 5)
    both, gone, new = (at, "p1", "A", None, 2, "x"), (at, "p2", "B", None, 4, "y"), (at, None, "C", None, 1, "z")
    report = spark.createDataFrame([(*both, at), (*gone, later), (*gone, at)], REPORT_ROW)
    hits = spark.createDataFrame([both, both, new, new], HIT)
    assert spark_rows(daily.reconcile(report, hits)) == bag([(*gone, "outdated", at), (*new, "unreported", None)])


def test_evidence_covers_every_hit(spark):
    inputs = fraud.rule_inputs(read_inputs(spark, folder("sf0.001")))
    rows = fraud.hit_evidence(inputs).collect()
    last = {1: 1, 2: 1, 3: 1, 4: 2, 5: 4}
    hit = ["event_code", "event_dt", "passport", "fio", "phone"]
    ends = bag(tuple(r[c] for c in hit) for r in rows if r["position"] == last[r["event_code"]])
    assert ends == spark_rows(fraud.fraud_hits(inputs).select(*hit))
    assert {r["event_code"] for r in rows} == set(last)
    assert all(r["trans_date"] == r["event_dt"] for r in rows if r["position"] == last[r["event_code"]])
    assert all(r["oper_result"] == ("SUCCESS" if r["position"] == 4 else "REJECT") for r in rows if r["event_code"] == 5)
