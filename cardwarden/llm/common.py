"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.session import fresh_dir

# The six ASCII white-space characters; words are what lies between them.
# ``bytes.split()`` without arguments splits at exactly these characters.
SPACES = " \t\n\x0b\x0c\r"
SPACE_PATTERN = r"[\x20\x09-\x0D]"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a table once to shared storage and read it back.

    Cuts the lineage, so that a lost executor never repeats the work before
    it, and gives the planner the table's real size for choosing joins.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use the result several times in ``body``.

    A plain column that a later expression uses inside a lambda may be
    computed again for every array element; a lambda variable never is.
    """
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text in order; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACE_PATTERN + "+"))


def crc_remainder(key: str, modulus: int) -> Column:
    """crc32 of a key's decimal text modulo ``modulus``: a stable way to hold rows out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % modulus
