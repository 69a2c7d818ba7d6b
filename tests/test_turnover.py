"""Turnover on made-up operations: places by time, unknown terminals, nulls."""

import datetime as dt
from decimal import Decimal

from cardwarden.plans.history import turnover
from cardwarden.schemas import SENTINEL, TERMINAL_HISTORY, TRANSACTION
from tests.conftest import bag, spark_rows


def test_operations_count_where_the_terminal_stood(spark):
    day, moved = dt.datetime(2025, 3, 1), dt.datetime(2025, 3, 1, 12)
    history = spark.createDataFrame([
        ("A1", "ATM", "Old", "x", day, moved - dt.timedelta(seconds=1), 0), ("A1", "ATM", "New", "x", moved, SENTINEL, 1)], TERMINAL_HISTORY)

    def row(i, hour, card, amount, terminal):
        at = None if hour is None else day.replace(hour=hour)
        return (i, at, card, "PAYMENT", None if amount is None else Decimal(amount), "SUCCESS", terminal)

    fact = spark.createDataFrame([
        row(1, 10, "c1", "1.50", "A1"), row(2, 11, "c1", None, "A1"), row(3, 13, "c2", "2.00", "A1"),
        row(4, 13, None, None, "unknown"), row(5, None, "c1", "4.00", "A1")], TRANSACTION)
    rest = ("PAYMENT", "SUCCESS")
    assert spark_rows(turnover(fact, history)) == bag([
        (day.date(), "Old", "ATM", *rest, 2, Decimal("1.50"), 1), (day.date(), "New", "ATM", *rest, 1, Decimal("2.00"), 1),
        (day.date(), None, None, *rest, 1, None, 0), (None, None, None, *rest, 1, Decimal("4.00"), 1)])
