import os
import tempfile

import duckdb
import pytest

from cardwarden.session import build_session

DATA = os.environ["TEST_DATA_DIR"]
TABLES = ("holders", "accounts", "cards", "txn_feed", "terminal_snapshots", "blacklist_feed")


def folder(scale: str) -> str:
    return os.path.join(DATA, scale)


@pytest.fixture(scope="session")
def spark():
    s = build_session("local[8]", 8)
    if not s.sparkContext.getCheckpointDir():
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cardwarden-ckpt-"))
    yield s
    s.stop()


def duck(scale_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{scale_dir}/{t}.parquet')")
    return con


def _norm(v):
    from decimal import Decimal

    if isinstance(v, Decimal):
        return str(v.quantize(Decimal("0.01")))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def bag(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def spark_rows(df):
    return bag(tuple(r) for r in df.collect())


def duck_rows(con, sql, columns):
    cols = ", ".join(f'"{c}"' for c in columns)
    return bag(con.execute(f"SELECT {cols} FROM ({sql}) q").fetchall())
