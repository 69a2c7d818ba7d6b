"""City hops and amount guessing on a stream of transactions, right however late a row arrives.

Both rules look at a key's whole ordered sequence: a late row can complete a
hit or break one anywhere in it.  Each batch adds its owned rows to the stored
sequences and judges the touched keys again.  Their hits replace the stored
ones, so a hit that a late row breaks is withdrawn.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardwarden.operators import owners, rules
from cardwarden.operators.owners import enrich_with_terminal, owned_transactions
from cardwarden.operators.sequence import enough_tasks, hot_key_chunks
from cardwarden.plans.store import Store
from cardwarden.plans.tables import stored
from cardwarden.schemas import HIT, HIT_COLUMNS, TRANSACTION_COLUMNS
from cardwarden.sources.feeds import read_transactions


class SequenceRuleStream:
    """Stored transactions and hits of one rule, by key (card or passport).

    Tables under ``root``: ``rows`` by batch; ``hits`` with a row or more for
    every key that a batch touched, without a hit where the key has none.  The
    newest batch of a key counts.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, prepare: Callable[[DataFrame], DataFrame], rule: Callable[..., DataFrame]):
        self.store = Store(spark, root)
        self.key, self.prepare, self.rule = key, prepare, rule

    def on_rows(self, rows: DataFrame, batch_id: int) -> None:
        """Take in feed rows of whole files; a repeated batch changes nothing."""
        step = f"batch-{batch_id:09d}"
        done = self.store.marks("batch")
        if step in done:
            return
        new = self.prepare(read_transactions(rows).select(*TRANSACTION_COLUMNS))
        self.store.put(new.withColumn("run", F.lit(step)), "rows")
        touched = self.store.rows("rows", new.schema, [step]).select(F.col(self.key).alias("_key")).distinct()
        held = self.store.rows("rows", new.schema, [*done, step])
        # The hot keys are found from all stored rows: one column of a table, without a join.
        chunks, tasks = hot_key_chunks(held, self.key, "trans_date"), enough_tasks(held, held.count())
        # Picking the rows of very many keys would move all rows once more than judging every key does.
        few = touched.count() <= owners.MAX_BROADCAST_PROFILES
        judged = held.join(F.broadcast(touched), F.col(self.key).eqNullSafe(F.col("_key")), "left_semi") if few else held
        hits = self.rule(judged, keep=[self.key], chunks=chunks, tasks=tasks)
        self.store.put(touched.join(hits, F.col("_key").eqNullSafe(F.col(self.key)), "left").select(
            F.col("_key").cast("string").alias("key"), *HIT_COLUMNS, F.lit(step).alias("run")), "hits")
        self.store.mark(step, {})

    def result(self) -> DataFrame:
        """The hits as they stand."""
        hits = self.store.rows("hits", T.StructType([T.StructField("key", T.StringType()), *HIT.fields]), self.store.marks("batch"))
        newest = hits.groupBy(F.col("key").alias("_key")).agg(F.max("run").alias("_run"))
        return hits.where("event_code is not null").join(
            newest, F.col("key").eqNullSafe(F.col("_key")) & (F.col("run") == F.col("_run")), "left_semi").select(*HIT_COLUMNS)


def city_hops(spark: SparkSession, root: str, profiles: DataFrame, terminals: DataFrame) -> SequenceRuleStream:
    """Earliest city hop per client, upserted as transactions arrive; only the columns that the rule reads are stored."""
    profiles = stored(profiles.select("card_num", "passport_num", "fio", "phone"), "profiles")

    def prepare(txns: DataFrame) -> DataFrame:
        return enrich_with_terminal(owned_transactions(txns, profiles), terminals).select(
            *rules.PLACED_ORDER, "terminal_city", "passport_num", "fio", "phone")

    return SequenceRuleStream(spark, root, "passport_num", prepare, partial(rules.fraud_city_hop, order=rules.PLACED_ORDER))


def amount_guessing(spark: SparkSession, root: str, profiles: DataFrame) -> SequenceRuleStream:
    """Amount-guessing hits, added and withdrawn as transactions arrive; only hits are joined to their owners."""
    def rule(txns: DataFrame, keep: Sequence[str], **dealt) -> DataFrame:
        return rules.tag_events(owned_transactions(rules.guessed_amounts(txns, **dealt), profiles), 5, keep=keep)

    return SequenceRuleStream(spark, root, "card_num", lambda txns: txns.join(profiles.select("card_num"), "card_num", "left_semi"), rule)
