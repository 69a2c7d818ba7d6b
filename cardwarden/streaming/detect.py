"""Streaming detection of the per-transaction fraud rules.

The transaction stream is typed, joined to the static card profiles (a
stream-static inner join) and run through the single-pass rules 1-3; hits go
to a Parquet file sink, whose commit log makes every micro-batch land exactly
once, also across restarts from the checkpoint.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cardwarden.operators.owners import owned_transactions
from cardwarden.operators.rules import point_rule_hits
from cardwarden.schemas import TRANSACTION_COLUMNS
from cardwarden.sources.feeds import read_transactions


def point_rule_hit_stream(txn_stream: DataFrame, profiles: DataFrame) -> DataFrame:
    """Hits of codes 1-3 for a stream of transaction feed rows."""
    txns = read_transactions(txn_stream).select(*TRANSACTION_COLUMNS)
    return point_rule_hits(owned_transactions(txns, profiles), (1, 2, 3))


def start_point_rules(spark: SparkSession, landing: str, schema: T.StructType, profiles: DataFrame, sink: str,
                      checkpoint: str, max_files_per_trigger: int = 4, available_now: bool = True) -> StreamingQuery:
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
    writer = (
        point_rule_hit_stream(stream, profiles)
        .writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="0 seconds")
    return writer.start()


def stop_after_batches(query: StreamingQuery, batches: int, timeout_s: float = 300.0) -> None:
    """Stop a running query once it has completed ``batches`` micro-batches (a deliberate interruption)."""
    deadline = time.time() + timeout_s
    while time.time() < deadline and query.isActive:
        p = query.lastProgress
        if p is not None and p.get("batchId", -1) + 1 >= batches:
            break
        time.sleep(0.2)
    query.stop()
