"""Hand-made boundary cases for the rules (all people, cards and places are made up for the test)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from cardwarden.operators import rules
from cardwarden.plans.warehouse import unreported
from cardwarden.schemas import HIT

OWNED = ("trans_id long, trans_date timestamp_ntz, card_num string, oper_type string, amt decimal(16,2), "
         "oper_result string, terminal string, passport_num string, fio string, phone string, "
         "passport_valid_to date, valid_to date, terminal_city string, terminal_type string, terminal_address string")
T0 = dt.datetime(2025, 3, 1, 10, 0, 0)


def row(i, ts, city="A", card="c1", result="SUCCESS", amt="10.00", typ="PAYMENT", expiry=None, passport="p1"):
    return (i, ts, card, typ, Decimal(amt), result, "T1", passport, "Ivanov I", "+7 000", expiry, None, city, "ATM", "x")


def hop_hits(spark, gap, gap_s):
    df = spark.createDataFrame([row(1, T0, "A"), row(2, T0 + dt.timedelta(seconds=gap_s), "B")], OWNED)
    return rules.fraud_city_hop(df, gap=gap).count()


def test_city_hop_uses_the_hour_component(spark):
    gaps = [3600, 7199, 7200, 25 * 3600 + 300]
    assert [hop_hits(spark, rules.COMPONENT, g) for g in gaps] == [1, 1, 0, 1]
    assert [hop_hits(spark, rules.ELAPSED, g) for g in gaps] == [1, 0, 0, 0]


def test_city_hop_reports_only_the_earliest_hop(spark):
    ts = [T0, T0 + dt.timedelta(minutes=10), T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, minutes=5)]
    df = spark.createDataFrame([row(i, t, c) for i, (t, c) in enumerate(zip(ts, "ABAB"))], OWNED)
    got = rules.fraud_city_hop(df).collect()
    assert [r["event_dt"] for r in got] == [ts[1]]
    # The middle gap is 47:50, hour component 23: not a hop.
    assert rules.fraud_city_hop(df, first_only=False).count() == 2


def guess_rows(gap_s, types=("PAYMENT",) * 4, amts=("40", "30", "20", "10"), results=("REJECT",) * 3 + ("SUCCESS",)):
    return [row(i, T0 + dt.timedelta(seconds=gap_s * i), result=results[i], amt=amts[i], typ=types[i]) for i in range(4)]


def test_amount_guessing_uses_the_minute_component(spark):
    def hits(gap_s, gap):
        return rules.fraud_amount_guessing(spark.createDataFrame(guess_rows(gap_s), OWNED), gap=gap).count()

    gaps = [1200, 1259, 1260, 3900]
    assert [hits(g, rules.COMPONENT) for g in gaps] == [1, 1, 0, 1]
    assert [hits(g, rules.ELAPSED) for g in gaps] == [1, 0, 0, 0]


def test_amount_guessing_checks_only_the_last_type(spark):
    def hits(rows_):
        return rules.fraud_amount_guessing(spark.createDataFrame(rows_, OWNED)).count()

    assert hits(guess_rows(60, types=("DEPOSIT", "PAYMENT", "PAYMENT", "PAYMENT"))) == 1
    assert hits(guess_rows(60, types=("PAYMENT", "PAYMENT", "PAYMENT", "DEPOSIT"))) == 0
    assert hits(guess_rows(60, amts=("40", "30", "30", "10"))) == 0
    assert hits(guess_rows(60)[1:]) == 0


def test_expiry_day_counts_from_midnight(spark):
    exp = dt.date(2025, 1, 5)
    df = spark.createDataFrame(
        [row(1, dt.datetime(2025, 1, 4, 23, 59, 59), expiry=exp), row(2, dt.datetime(2025, 1, 5), expiry=exp),
         row(3, dt.datetime(2025, 1, 5), expiry=None)],
        OWNED,
    )
    got = rules.fraud_expired_passport(df).collect()
    assert [r["event_dt"] for r in got] == [dt.datetime(2025, 1, 5)]


def test_ties_give_the_same_result_in_any_input_order(spark):
    rows_ = guess_rows(60) + [row(9, T0 + dt.timedelta(seconds=180), result="SUCCESS", amt="5")]
    a = rules.fraud_amount_guessing(spark.createDataFrame(rows_, OWNED)).collect()
    b = rules.fraud_amount_guessing(spark.createDataFrame(list(reversed(rows_)), OWNED).repartition(7)).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_report_matching_treats_nulls_as_equal_and_keeps_run_duplicates(spark):
    hit = (T0, "p1", "Ivanov I", None, 2, "x")
    hits = spark.createDataFrame([hit, hit], HIT)
    empty = spark.createDataFrame([], HIT)
    assert unreported(hits, empty).count() == 2
    assert unreported(hits, spark.createDataFrame([hit], HIT)).count() == 0
    assert unreported(hits.where(F.col("phone").isNull()), hits.limit(1)).count() == 0
