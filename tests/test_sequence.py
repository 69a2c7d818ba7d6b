"""The hot-key-safe neighbour operator must equal a plain window exactly."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from cardwarden.operators.sequence import ROWS_PER_TASK, enough_tasks, hot_key_chunks, plain_previous, previous_rows
from tests.conftest import spark_rows


def _rows(seed: int, n: int):
    rnd = random.Random(seed)
    base = dt.datetime(2025, 3, 1)
    out = []
    for i in range(n):
        r = rnd.random()
        key = "hot" if r < 0.5 else (None if r < 0.55 else f"k{rnd.randrange(20)}")
        ts = None if rnd.random() < 0.05 else base + dt.timedelta(seconds=rnd.randrange(0, 86400 * 5))
        out.append((i, key, ts, rnd.choice(["A", "B", None]), rnd.randrange(100)))
    return out


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("descending", [False, True])
def test_chunked_equals_plain_window(spark, seed, descending):
    df = spark.createDataFrame(
        _rows(seed, 600), "id long, k string, ts timestamp_ntz, city string, amt int"
    )
    order = ["ts", "id"]
    cols = ["ts", "city", "amt"]
    plan = hot_key_chunks(df, "k", "ts", partitions=4)
    assert plan.count() >= 1  # the hot key is split
    got = previous_rows(df, "k", order, cols, 3, descending=descending, chunks=plan)
    want = plain_previous(df, "k", order, cols, 3, descending=descending)
    sel = ["id"] + [f"prev_{c}_{k}" for k in (1, 2, 3) for c in cols]
    assert spark_rows(got.select(*sel)) == spark_rows(want.select(*sel))


def test_sparse_chunks_take_context_from_further_back(spark):
    # Two bursts far apart: most time chunks in between are empty.
    base = dt.datetime(2025, 3, 1)
    rows = [(i, "hot", base + dt.timedelta(seconds=i), "A", i) for i in range(50)]
    rows += [(100 + i, "hot", base + dt.timedelta(days=30, seconds=i), "B", i) for i in range(50)]
    rows += [(1000 + i, f"k{i}", base, "C", i) for i in range(10)]
    df = spark.createDataFrame(rows, "id long, k string, ts timestamp_ntz, city string, amt int")
    plan = hot_key_chunks(df, "k", "ts", partitions=8)
    got = previous_rows(df, "k", ["ts", "id"], ["id"], 3, chunks=plan)
    want = plain_previous(df, "k", ["ts", "id"], ["id"], 3)
    sel = ["id", "prev_id_1", "prev_id_2", "prev_id_3"]
    assert spark_rows(got.select(*sel)) == spark_rows(want.select(*sel))
    first_b = got.where(F.col("id") == 100).select("prev_id_1", "prev_id_2", "prev_id_3").first()
    assert tuple(first_b) == (49, 48, 47)


def test_stray_date_and_burst_still_give_even_chunks(spark):
    burst = dt.datetime(2025, 3, 1)
    times = [dt.datetime(1970, 1, 1)] + [burst + dt.timedelta(seconds=i) for i in range(2000)]
    df = spark.createDataFrame([(i, "hot", t) for i, t in enumerate(times)], "id long, k string, ts timestamp_ntz")
    bounds = hot_key_chunks(df, "k", "ts", partitions=4).first()["_bounds"]
    epoch = dt.datetime(1970, 1, 1)
    seconds = [(t - epoch).total_seconds() for t in times]
    sizes = [sum(1 for s in seconds if sum(b <= s for b in bounds) == i) for i in range(len(bounds) + 1)]
    assert sum(sizes) == 2001 and max(sizes) < 1.2 * 2001 / 8
    got = previous_rows(df, "k", ["ts", "id"], ["id"], 2, chunks=hot_key_chunks(df, "k", "ts", partitions=4))
    want = plain_previous(df, "k", ["ts", "id"], ["id"], 2)
    assert spark_rows(got.select("id", "prev_id_1", "prev_id_2")) == spark_rows(want.select("id", "prev_id_1", "prev_id_2"))


def test_more_rows_get_more_tasks_and_the_same_neighbours(spark):
    df = spark.createDataFrame(_rows(4, 300), "id long, k string, ts timestamp_ntz, city string, amt int")
    assert enough_tasks(df, 50 * ROWS_PER_TASK) == 50
    sel = ["id", "prev_id_1", "prev_id_2"]
    for partitions in (1, 8):  # without and with hot keys
        got = previous_rows(df, "k", ["ts", "id"], ["id"], 2, chunks=hot_key_chunks(df, "k", "ts", partitions), tasks=13)
        assert spark_rows(got.select(*sel)) == spark_rows(plain_previous(df, "k", ["ts", "id"], ["id"], 2).select(*sel))


def test_made_columns_do_not_move_between_tasks(spark, capsys):
    rows = [(k, dt.datetime(2025, 1, 1) + dt.timedelta(minutes=7 * i % 400), i) for i in range(300) for k in ("hot", f"k{i % 40}")]
    df = spark.createDataFrame(rows, "k string, ts timestamp_ntz, id int")
    pair = F.struct("ts", "id")
    for partitions in (1, 8):  # without and with chunks
        plan = hot_key_chunks(df, "k", "ts", partitions)
        got = previous_rows(df, "k", ["ts", "id"], ["both"], 2, chunks=plan, made={"both": pair})
        want = plain_previous(df.withColumn("both", pair), "k", ["ts", "id"], ["both"], 2)
        assert sorted(map(str, got.select(want.columns).collect())) == sorted(map(str, want.collect()))
        capsys.readouterr()
        got.explain("formatted")
        moved = [text.split("\n")[1] for text in capsys.readouterr().out.split(") Exchange")[1:] if "hashpartitioning(k" in text.split("\n\n")[0]]
        assert moved and not any("both" in columns for columns in moved)
