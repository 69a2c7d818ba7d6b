"""Repair of rejected transaction files against a file-by-file replay."""

import pytest

from cardwarden.plans.repair import repair, repair_rejected_files
from cardwarden.plans.tables import read_inputs
from cardwarden.plans.warehouse import Warehouse
from cardwarden.schemas import TXN_FEED
from cardwarden.session import fresh_dir
from cardwarden.sources import feeds
from tests import brute
from tests.conftest import bag, folder, spark_rows


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_repair_matches_replay(spark, scale):
    inp = read_inputs(spark, folder(scale))
    cards = {r[0] for r in inp.cards.select("card_num").collect()}
    want = brute.replay_repair([r.asDict() for r in inp.txn_feed.collect()], cards)
    assert want
    assert spark_rows(repair_rejected_files(spark, folder(scale))) == bag(want)


def test_conflicting_copies_wait_for_a_later_file_and_nothing_is_appended_twice(spark):
    def row(i, amount, day, card="c1"):  # made-up transactions
        return (i, "2025-03-01 10:00:00", card, "PAYMENT", amount, "SUCCESS", None, f"transactions_0{day}032025.txt")

    rows = [row(1, "5,00", 1), row(2, "1,00", 2), row(2, "2,00", 2), row(3, "3,00", 2), row(3, "3,00", 2),
            row(1, "9,00", 2), row(2, "4,00", 3), row(3, "8,00", 3), row(4, "4,00", 3, "unknown"), row(None, None, 3)]
    feed, cards = spark.createDataFrame(rows, TXN_FEED), spark.createDataFrame([("c1",)], "card_num string")
    w = Warehouse(spark, fresh_dir(spark, "repair-test"))
    w.load({feeds.TRANSACTIONS: feed}, cards)
    assert sorted((r["trans_id"], str(r["amt"])) for r in repair(w, cards).collect()) == [(2, "4.00"), (3, "3.00")]
    assert repair(w, cards).isEmpty()
    assert sorted(r["trans_id"] for r in w.fact().collect()) == [1, 2, 3]
    faults = spark.read.parquet(f"{w.store.root}/repair_faults").select("transaction_id", "amount", "reason")
    assert spark_rows(faults) == bag([(2, "1,00", "duplicate_key"), (2, "2,00", "duplicate_key"), (1, "9,00", "duplicate_key"),
                                      (3, "8,00", "duplicate_key"), (4, "4,00", "orphan"), (None, None, "null_key")])
