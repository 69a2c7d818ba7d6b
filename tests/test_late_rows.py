"""Hits of the sequence rules follow rows that arrive many files late."""

import datetime as dt

import pytest

from cardwarden.operators import owners
from cardwarden.operators.owners import card_profiles
from cardwarden.plans.tables import read_inputs
from cardwarden.schemas import TXN_FEED
from cardwarden.session import fresh_dir
from cardwarden.streaming.stateful import amount_guessing, city_hops
from tests.conftest import folder


def test_late_rows_add_and_withdraw_hits(spark):
    inp = read_inputs(spark, folder("sf0.001"))
    profiles = card_profiles(inp.cards, inp.accounts, inp.holders)
    one, two = (r["card_num"] for r in profiles.orderBy("card_num").limit(2).collect())

    def batch(day, *rows):  # made-up transactions of 1 June in the file of a later day
        return spark.createDataFrame([(i, f"2025-06-01 10:{minute:02d}:00", card, "PAYMENT", amount, result, None, f"transactions_{day:02d}062025.txt")
                                      for i, minute, card, amount, result in rows], TXN_FEED)

    stream = amount_guessing(spark, fresh_dir(spark, "late-rows"), profiles)
    first = batch(1, (1, 0, one, "9,00", "REJECT"), (2, 5, one, "8,00", "REJECT"), (3, 10, one, "7,00", "REJECT"), (4, 15, one, "6,00", "SUCCESS"),
                  (5, 0, two, "9,00", "REJECT"), (6, 5, two, "8,00", "REJECT"), (8, 15, two, "6,00", "SUCCESS"))
    stream.on_rows(first, 0)
    phones = {r["card_num"]: (r["passport_num"], r["fio"]) for r in profiles.where(profiles["card_num"].isin(one, two)).collect()}
    assert [(r["passport"], r["fio"]) for r in stream.result().collect()] == [phones[one]]
    # Ten files late: one row comes between the attempts on the first card, one completes those on the second.
    late = batch(11, (9, 12, one, "50,00", "SUCCESS"), (7, 10, two, "7,00", "REJECT"))
    stream.on_rows(late, 1)
    stream.on_rows(late, 1)
    assert [(r["passport"], r["fio"]) for r in stream.result().collect()] == [phones[two]]


@pytest.mark.parametrize("broadcast", [0, 100])
def test_late_rows_bring_hops_forward(spark, monkeypatch, broadcast):
    """With few touched passports and with too many to broadcast; the stored rows hold no more than the rule needs."""
    monkeypatch.setattr(owners, "MAX_BROADCAST_PROFILES", broadcast)
    profiles = spark.createDataFrame([("card 1", "passport 1", "name 1", None, "account 1"), ("card 2", None, "name 2", None, "account 2")],
                                     "card_num string, passport_num string, fio string, phone string, account_num string")
    terminals = spark.createDataFrame([("A1", "ATM", "Omsk", "x"), ("A2", "ATM", "Perm", "y")],
                                      "terminal_id string, terminal_type string, terminal_city string, terminal_address string")

    def batch(day, *rows):  # made-up transactions of 1 June in the file of a later day
        return spark.createDataFrame([(i, f"2025-06-01 10:{minute:02d}:00", card, "PAYMENT", "9,00", "SUCCESS", terminal, f"transactions_{day:02d}062025.txt")
                                      for i, minute, card, terminal in rows], TXN_FEED)

    root = fresh_dir(spark, "late-hops")
    stream = city_hops(spark, root, profiles, terminals)
    stream.on_rows(batch(1, (1, 0, "card 1", "A1"), (2, 30, "card 1", "A2"), (3, 0, "card 2", "A1"), (4, 40, "card 2", "A2")), 0)
    stream.on_rows(batch(9, (5, 10, "card 1", "A2")), 1)
    assert {(r["passport"], r["event_dt"]) for r in stream.result().collect()} == {
        ("passport 1", dt.datetime(2025, 6, 1, 10, 10)), (None, dt.datetime(2025, 6, 1, 10, 40))}
    assert not {"terminal_address", "account_num"} & set(spark.read.parquet(f"{root}/rows").columns)
