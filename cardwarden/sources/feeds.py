"""Routing of delivered files to feeds, and typed readers for each feed.

A delivered file belongs to a feed only when its name is exactly
``transactions_DDMMYYYY.txt``, ``terminals_DDMMYYYY.xlsx`` or
``passport_blacklist_DDMMYYYY.xlsx`` with a real calendar date.  The date in
the name (not the text of the name, and not the order of arrival) decides the
order in which files are applied.

The readers take feed-shaped DataFrames (one row per file row, carrying a
``file_name`` column) and return typed rows under the warehouse's names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.columns import END_OF_TEXT, parse_amount, parse_timestamp

TRANSACTIONS = "transactions"
TERMINALS = "terminals"
BLACKLIST = "passport_blacklist"
FEEDS = (TRANSACTIONS, TERMINALS, BLACKLIST)

# File name patterns of the three feeds; group 1 is the DDMMYYYY date.
FEED_PATTERNS = {
    TRANSACTIONS: r"^transactions_(\d{8})\.txt" + END_OF_TEXT,
    TERMINALS: r"^terminals_(\d{8})\.xlsx" + END_OF_TEXT,
    BLACKLIST: r"^passport_blacklist_(\d{8})\.xlsx" + END_OF_TEXT,
}


# Length of the name before the date digits, per feed.
_PREFIX_LENGTH = {TRANSACTIONS: len("transactions_"), TERMINALS: len("terminals_"),
                  BLACKLIST: len("passport_blacklist_")}


def feed_file_date(name: Column | str, feed: str) -> Column:
    """Date in a file name of ``feed``; null when the name is not routed to it."""
    c = F.col(name) if isinstance(name, str) else name
    # The pattern fixes where the eight date digits are.
    digits = F.substring(c, _PREFIX_LENGTH[feed] + 1, 8)
    return F.when(c.rlike(FEED_PATTERNS[feed]), F.try_to_date(digits, "ddMMyyyy"))


def routed(df: DataFrame, feed: str, date_col: str = "file_date") -> DataFrame:
    """Rows of ``df`` whose ``file_name`` is routed to ``feed``, tagged with the file date."""
    return df.withColumn(date_col, feed_file_date("file_name", feed)).where(F.col(date_col).isNotNull())


def read_transactions(txn_feed: DataFrame) -> DataFrame:
    """Typed transactions of routed transaction files.

    ``trans_date`` and ``amt`` are null where the text is unreadable; every
    other column is copied unchanged.  Repeated rows stay.
    """
    return routed(txn_feed, TRANSACTIONS).select(
        F.col("transaction_id").cast("bigint").alias("trans_id"),
        parse_timestamp("transaction_date").alias("trans_date"),
        F.col("card_num"),
        F.col("oper_type"),
        parse_amount("amount").alias("amt"),
        F.col("oper_result"),
        F.col("terminal"),
        F.col("file_date"),
        F.col("file_name"),
    )


def read_terminals(terminal_snapshots: DataFrame) -> DataFrame:
    """Rows of routed terminal snapshot files, tagged with ``snapshot_date``."""
    return routed(terminal_snapshots, TERMINALS, "snapshot_date").select(
        "terminal_id", "terminal_type", "terminal_city", "terminal_address", "snapshot_date", "file_name"
    )


def read_blacklist(blacklist_feed: DataFrame) -> DataFrame:
    """Rows of routed blacklist files as ``passport_num`` and the listing day ``entry_dt``."""
    return routed(blacklist_feed, BLACKLIST).select(
        F.col("passport").alias("passport_num"),
        F.to_date(F.col("date")).alias("entry_dt"),
        F.col("file_date"),
        F.col("file_name"),
    )


def route_feed_files(txn_feed: DataFrame, terminal_snapshots: DataFrame, blacklist_feed: DataFrame) -> DataFrame:
    """One row per routed file: file_name, feed, file_date and its row count.

    Counting happens per table with partial aggregation, so only one row per
    file leaves each map task.
    """
    parts = []
    for feed, df in ((TRANSACTIONS, txn_feed), (TERMINALS, terminal_snapshots), (BLACKLIST, blacklist_feed)):
        counted = df.groupBy("file_name").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(
            routed(counted, feed).select(
                "file_name", F.lit(feed).alias("feed"), "file_date", F.col("rows").cast("bigint")
            )
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stage_latest_files(routed_files: DataFrame) -> DataFrame:
    """Per feed, the routed file with the latest file date and its row count.

    ``routed_files`` is the output of :func:`route_feed_files`, one row per
    file, so the ranking runs over file metadata only.
    """
    latest = routed_files.groupBy("feed").agg(
        F.max_by(F.struct("file_date", "file_name", "rows"), F.struct("file_date", "file_name")).alias("f")
    )
    return latest.select(
        "feed",
        F.col("f.file_name").alias("file_name"),
        F.col("f.file_date").alias("file_date"),
        F.col("f.rows").cast("bigint").alias("row_count"),
    )


def latest_file_rows(df: DataFrame, feed: str, date_col: str = "file_date") -> DataFrame:
    """Rows of the newest routed file of ``feed`` in ``df`` (the feed's staging view).

    The newest date is found by an aggregate and applied as a join on the
    file date, so the filter stays a plain equality that Spark can push
    down; no data passes through the driver.
    """
    tagged = routed(df, feed, date_col)
    newest = tagged.agg(F.max(date_col).alias("_newest"))
    return tagged.join(F.broadcast(newest), F.col(date_col) == F.col("_newest"), "left_semi")
