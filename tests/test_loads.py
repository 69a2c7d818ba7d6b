"""Set-based loads against file-by-file replays, on the small and the odd tables."""

import pytest
from pyspark.sql import functions as F

from cardwarden.plans import history as H
from cardwarden.plans import intake as I
from cardwarden.plans import loads as L
from cardwarden.plans.tables import read_inputs
from cardwarden.sources import feeds
from tests import brute
from tests.conftest import bag, folder, spark_rows

SCALES = ["sf0.001", "sf0.01", "odd"]


def _dicts(df):
    return [r.asDict() for r in df.collect()]


@pytest.mark.parametrize("scale", SCALES)
def test_transaction_load_matches_replay(spark, scale):
    d = folder(scale)
    inp = read_inputs(spark, d)
    cards = {r[0] for r in inp.cards.select("card_num").collect()}
    verdicts, fact = brute.replay_transactions(_dicts(inp.txn_feed), cards)
    assert spark_rows(H.load_transaction_files(spark, d)) == bag(fact)
    got = {r["file_name"]: (r["feed"], r["file_date"], r["verdict"], r["reason"])
           for r in I.validate_feed_files(spark, d).where(F.col("feed") == "transactions").collect()}
    assert got == verdicts


def test_each_text_is_read_once(spark, capsys):
    L.typed_transactions(feeds.routed(read_inputs(spark, folder("sf0.001")).txn_feed, feeds.TRANSACTIONS)).explain()
    plan = capsys.readouterr().out
    assert [plan.count(f"RLIKE({column}") for column in ("transaction_date", "amount")] == [1, 1]


@pytest.mark.parametrize("scale", SCALES)
def test_blacklist_load_matches_replay(spark, scale):
    d = folder(scale)
    verdicts, stored = brute.replay_blacklist(_dicts(read_inputs(spark, d).blacklist_feed))
    assert spark_rows(H.load_blacklist_files(spark, d)) == bag(stored)
    got = {r["file_name"]: (r["feed"], r["file_date"], r["verdict"], r["reason"])
           for r in I.validate_feed_files(spark, d).where(F.col("feed") == "passport_blacklist").collect()}
    assert got == verdicts


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("null_safe", [False, True])
def test_terminal_replay_matches_file_by_file(spark, scale, null_safe):
    d = folder(scale)
    verdicts, hist, changes = brute.replay_terminals(_dicts(read_inputs(spark, d).terminal_snapshots), null_safe)
    job = H.load_terminal_snapshots_null_safe if null_safe else H.load_terminal_snapshots
    assert spark_rows(job(spark, d)) == bag(hist)
    if not null_safe:
        got = {r["file_name"]: (r["feed"], r["file_date"], r["verdict"], r["reason"])
               for r in I.validate_feed_files(spark, d).where(F.col("feed") == "terminals").collect()}
        assert got == verdicts
        first = min((c[0] for c in changes), default=None)
        want = bag((c[0], c[1], "new" if c[2] == "returned" else c[2]) for c in changes if first is not None and c[0] > first)
        assert spark_rows(H.snapshot_diff(spark, d).select("snapshot_date", "terminal_id", "change")) == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_history_obeys_type2_laws(spark, scale):
    assert H.check_history_integrity(spark, folder(scale)).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_merge_of_last_snapshot_equals_full_replay(spark, scale):
    from cardwarden.plans import daily

    d = folder(scale)
    assert spark_rows(daily.merge_terminal_snapshot(spark, d)) == spark_rows(H.load_terminal_snapshots(spark, d))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_daily_append_of_last_file_lands_on_full_fact(spark, scale):
    from cardwarden.plans import daily

    d = folder(scale)
    row = daily.append_transaction_file(spark, d).first()
    assert row["fact_rows"] == H.load_transaction_files(spark, d).count()
    assert row["rows_appended"] in (0, row["rows_in_file"])
