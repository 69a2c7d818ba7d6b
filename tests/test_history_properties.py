"""Random snapshot sequences: the set-based terminal replay equals a file-by-file replay.

Terminal ids, cities and addresses are made up for the test.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from cardwarden.plans import history as H
from cardwarden.plans import loads as L
from cardwarden.schemas import TERMINAL_FEED
from tests import brute
from tests.conftest import bag, spark_rows

IDS = ["A0001", "A0002", "P0003", "P0004"]
VALUES = st.sampled_from([None, "X", "Y"])


@st.composite
def snapshot_days(draw):
    days = draw(st.integers(min_value=1, max_value=6))
    rows = []
    for i in range(days):
        d = dt.date(2025, 3, 1) + dt.timedelta(days=draw(st.integers(0, 1)) + 2 * i)
        name = f"terminals_{d:%d%m%Y}.xlsx"
        for tid in draw(st.lists(st.sampled_from(IDS), unique=True, max_size=4)):
            rows.append((tid, draw(st.sampled_from(["ATM", "POS", None])), draw(VALUES), draw(VALUES), name))
    return rows


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=snapshot_days(), null_safe=st.booleans())
def test_replay_equals_file_by_file(spark, rows, null_safe):
    df = spark.createDataFrame(rows, TERMINAL_FEED)
    _, hist, _ = brute.replay_terminals([r.asDict() for r in df.collect()], null_safe)
    got = L.replay_terminal_snapshots(df, null_safe=null_safe).history
    assert spark_rows(got) == bag(hist)
    assert H.history_violations(got).count() == 0


def test_many_terminals_are_replayed_without_a_python_call_for_each(spark, capsys):
    feed = spark.createDataFrame([("A0001", "ATM", "X", None, "terminals_01032025.xlsx")], TERMINAL_FEED)
    changes = L.terminal_changes(feed, [v for v in L.terminal_verdicts(feed) if v.accepted])
    changes.explain()
    plan = capsys.readouterr().out
    assert "Aggregate" in plan and "InPandas" not in plan
