"""Readers of delivered files on storage, producing feed-shaped rows.

Transaction files are ``;``-separated text with a header.  Columns are read
as text and selected by header name (files may order them differently and
carry extra columns); the file name comes from Spark's file metadata.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.schemas import TXN_FEED

TRANSACTION_HEADER = ["transaction_id", "transaction_date", "card_num", "oper_type", "amount", "oper_result", "terminal"]


def _files_by_header(spark: SparkSession, paths: list[str]) -> dict[str, list[str]]:
    """The files under the paths, grouped by their header line (one short read for each delivered file)."""
    groups: dict[str, list[str]] = {}
    for r in spark.read.format("binaryFile").load(paths).select("path").collect():
        header = spark.read.text(r["path"]).first()
        if header is not None:
            groups.setdefault(header["value"], []).append(r["path"])
    return groups


def read_transaction_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Rows of transaction text files in the shape of ``txn_feed``.

    Spark binds the columns of all files in one read by the first file's
    header, so files with different headers are read apart.  Every value stays
    text until typed by :func:`cardwarden.sources.feeds.read_transactions`, so
    a decimal comma is never misread as a thousands separator.
    """
    parts = [
        spark.read.option("sep", ";").option("header", True).option("inferSchema", False).csv(files).select(
            F.col("transaction_id").try_cast("bigint").alias("transaction_id"),
            *[F.col(c) for c in TRANSACTION_HEADER[1:]],
            F.col("_metadata.file_name").alias("file_name"),
        )
        for files in _files_by_header(spark, paths).values()
    ]
    if not parts:
        return spark.createDataFrame([], TXN_FEED)
    return reduce(DataFrame.unionByName, parts)
