"""Reading the raw input tables that the loads receive.

The inputs are one Parquet dataset per table under a folder given by the
caller.  Column pruning and filters reach the Parquet scan because every
query is declared on the DataFrame API.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cardwarden.session import fresh_dir
from cardwarden.sources import feeds

INPUT_TABLES = ("holders", "accounts", "cards", "txn_feed", "terminal_snapshots", "blacklist_feed")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a result as a table of its own on the shared storage, and read it back."""
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@dataclass(frozen=True)
class Inputs:
    """The six raw inputs of the card warehouse."""

    holders: DataFrame
    accounts: DataFrame
    cards: DataFrame
    txn_feed: DataFrame
    terminal_snapshots: DataFrame
    blacklist_feed: DataFrame

    def of(self, feed: str) -> DataFrame:
        """The rows of one feed."""
        return {feeds.TRANSACTIONS: self.txn_feed, feeds.TERMINALS: self.terminal_snapshots, feeds.BLACKLIST: self.blacklist_feed}[feed]


def read_inputs(spark: SparkSession, folder: str) -> Inputs:
    return Inputs(**{name: read_table(spark, folder, name) for name in INPUT_TABLES})
