"""Fraud rules over the delivered feeds, and the combined hit set.

These jobs evaluate the rules directly over everything delivered: all rows
of routed transaction files (repeated rows included), the client master
tables, the earliest listing date of each passport in the routed blacklist
files, and, for the city rule, the terminals of the newest routed snapshot.
The warehouse run (:mod:`cardwarden.plans.warehouse`) applies the same
rules to the loaded warehouse instead.

Each job takes ``(spark, folder)`` where ``folder`` holds the input tables,
and returns a lazy DataFrame.  Module-level ``*_SQL`` constants state the
same results in DuckDB SQL over views named after the input tables; the
tests compare both.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators import owners, rules
from cardwarden.operators.owners import (
    blacklist_listing,
    card_profiles,
    enrich_with_owner,
    enrich_with_terminal,
    owned_transactions,
)
from cardwarden.operators.sequence import chunk_plan, enough_tasks, key_counts, previous_rows
from cardwarden.plans.tables import Inputs, read_inputs, stored
from cardwarden.schemas import TRANSACTION_COLUMNS
from cardwarden.sources.feeds import TERMINALS, latest_file_rows, read_blacklist, read_transactions, routed
from cardwarden.functions.columns import seconds_between


class RuleInputs:
    """Typed transactions, card profiles and terminals in service: the start of every rule.

    The chunking plans for hot cards and hot passports share one count per
    card, mapped to passports through the (dimension-sized) profiles; each
    then sketches the times of its hot rows.  ``unique_ids`` says that no two
    transactions share an id and no two terminals either, as in the warehouse;
    ids then suffice to order transactions of one time.  ``keep`` stores the
    owned transactions where there are too many profiles to broadcast, so that
    the rules don't each move all transactions to their profiles.
    """

    def __init__(self, txns: DataFrame, profiles: DataFrame, terminals: DataFrame, profile_rows: int | None = None, unique_ids: bool = False,
                 keep: bool = False):
        self.card_order, self.hop_order = (rules.ID_ORDER, rules.ID_ORDER) if unique_ids else (rules.SEQUENCE_ORDER, rules.PLACED_ORDER)
        self.txns = txns
        self.profiles = profiles
        self.terminals = terminals
        self.profile_rows = profile_rows
        self._plans: tuple[DataFrame, DataFrame] | None = None
        self._tasks: int | None = None
        self._keep = keep and profile_rows is not None and profile_rows > owners.MAX_BROADCAST_PROFILES
        self._owned: DataFrame | None = None

    @property
    def owned(self) -> DataFrame:
        if self._owned is None:
            owned = owned_transactions(self.txns, self.profiles, self.profile_rows)
            self._owned = stored(owned, "owned-transactions") if self._keep else owned
        return self._owned

    @property
    def owned_at_terminals(self) -> DataFrame:
        return enrich_with_terminal(self.owned, self.terminals)

    @property
    def tasks(self) -> int:
        """How many tasks the sequence rules deal the transactions out to."""
        if self._tasks is None:
            self._tasks = enough_tasks(self.txns, self.txns.count())
        return self._tasks

    def guessed_amounts(self, gap: str = rules.COMPONENT, context: Sequence[str] = ()) -> DataFrame:
        """Transactions that end a run of amount guessing; only these are joined to their owners."""
        txns = self.txns.where("card_num is not null")
        made = {"txn": F.struct(*TRANSACTION_COLUMNS)} if "txn" in context else None
        ends = rules.guessed_amounts(txns, gap, self.chunk_plans()[0], context=context, tasks=self.tasks, order=self.card_order, made=made)
        return owned_transactions(ends, self.profiles, self.profile_rows)

    def chunk_plans(self) -> tuple[DataFrame, DataFrame]:
        """Hot-key plans ``(cards, passports)`` for :func:`previous_rows`."""
        if self._plans is None:
            parts = int(self.txns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
            per_card = key_counts(self.txns, "card_num").persist()
            try:
                cards = chunk_plan(per_card, self.txns, "card_num", "trans_date", parts)
                holders = self.profiles.select(F.col("card_num").alias("_hk"), "passport_num")
                per_passport = per_card.join(holders, "_hk").groupBy(F.col("passport_num").alias("_hk")).agg(F.sum("_n").alias("_n"))
                passports = chunk_plan(per_passport, self.owned, "passport_num", "trans_date", parts)
            finally:
                per_card.unpersist()
            self._plans = (cards, passports)
        return self._plans


def rule_inputs(inputs: Inputs, keep: bool = False) -> RuleInputs:
    """The rules' inputs from the delivered feeds; ``keep`` stores the typed transactions, for jobs that go over them several times."""
    txns = read_transactions(inputs.txn_feed).select(*TRANSACTION_COLUMNS)
    if keep:
        txns = stored(txns, "typed-transactions")
    listing = blacklist_listing(read_blacklist(inputs.blacklist_feed))
    profiles = card_profiles(inputs.cards, inputs.accounts, inputs.holders, listing)
    terminals = latest_file_rows(inputs.terminal_snapshots, TERMINALS, "snapshot_date")
    # One profile row per card at most; the count comes from Parquet footers.
    return RuleInputs(txns, profiles, terminals, inputs.cards.count(), keep=keep)


def city_hop_rule(ri: RuleInputs, gap: str = rules.COMPONENT, first_only: bool = True) -> DataFrame:
    return rules.fraud_city_hop(ri.owned_at_terminals, gap=gap, first_only=first_only, chunks=ri.chunk_plans()[1], tasks=ri.tasks,
                                order=ri.hop_order)


def amount_guessing_rule(ri: RuleInputs, gap: str = rules.COMPONENT) -> DataFrame:
    return rules.tag_events(ri.guessed_amounts(gap), 5)


def fraud_hits(ri: RuleInputs, gap: str = rules.COMPONENT) -> DataFrame:
    """All hits of the five rules as a bag (first hop only for code 4)."""
    return rules.union_hits(
        rules.point_rule_hits(ri.owned, (1, 2, 3)),
        city_hop_rule(ri, gap),
        amount_guessing_rule(ri, gap),
    )


def hit_evidence(ri: RuleInputs, gap: str = rules.COMPONENT) -> DataFrame:
    """The transactions behind every hit, one row each, oldest first (``position`` from 1).

    One transaction for codes 1 to 3, the two of a hop for code 4 (all hops at
    a group's earliest time), the four of a run for code 5.
    """
    behind = F.struct(*TRANSACTION_COLUMNS)
    owned = ri.owned.withColumn("txn", behind)
    point = rules.point_rule_hits(owned, (1, 2, 3), ["txn"]).withColumn("behind", F.array("txn"))
    hops = rules.city_hops(ri.owned_at_terminals, gap, ri.chunk_plans()[1], keep=["prev_txn_1", "txn"], context=["txn"],
                           tasks=ri.tasks, order=ri.hop_order, made={"txn": behind})
    first = hops.groupBy(F.col("passport").alias("_p"), F.col("fio").alias("_f"), F.col("phone").alias("_t")).agg(
        F.min("event_dt").alias("_first"))
    hops = hops.join(first, F.col("passport").eqNullSafe(F.col("_p")) & F.col("fio").eqNullSafe(F.col("_f"))
                     & F.col("phone").eqNullSafe(F.col("_t")) & (F.col("event_dt") == F.col("_first")), "left_semi")
    guesses = rules.tag_events(ri.guessed_amounts(gap, ["txn"]), 5, keep=["prev_txn_3", "prev_txn_2", "prev_txn_1", "txn"])
    parts = [point, hops.withColumn("behind", F.array("prev_txn_1", "txn")),
             guesses.withColumn("behind", F.array("prev_txn_3", "prev_txn_2", "prev_txn_1", "txn"))]
    hit = ["event_code", "event_dt", "passport", "fio", "phone"]
    rows = [p.select(*hit, F.posexplode("behind").alias("_pos", "txn")) for p in parts]
    return rows[0].unionByName(rows[1]).unionByName(rows[2]).select(
        *hit, (F.col("_pos") + 1).cast("int").alias("position"), "txn.*")


# ---- jobs over an input folder -------------------------------------------------


def blacklisted_passport_hits(spark: SparkSession, folder: str) -> DataFrame:
    return rules.fraud_blacklisted_passport(rule_inputs(read_inputs(spark, folder)).owned)


def expired_passport_hits(spark: SparkSession, folder: str) -> DataFrame:
    return rules.fraud_expired_passport(rule_inputs(read_inputs(spark, folder)).owned)


def invalid_contract_hits(spark: SparkSession, folder: str) -> DataFrame:
    return rules.fraud_invalid_contract(rule_inputs(read_inputs(spark, folder)).owned)


def city_hop_hits(spark: SparkSession, folder: str) -> DataFrame:
    return city_hop_rule(rule_inputs(read_inputs(spark, folder), keep=True))


def city_hop_elapsed_hits(spark: SparkSession, folder: str) -> DataFrame:
    return city_hop_rule(rule_inputs(read_inputs(spark, folder), keep=True), gap=rules.ELAPSED)


def city_hop_all_hits(spark: SparkSession, folder: str) -> DataFrame:
    return city_hop_rule(rule_inputs(read_inputs(spark, folder), keep=True), first_only=False)


def amount_guessing_hits(spark: SparkSession, folder: str) -> DataFrame:
    return amount_guessing_rule(rule_inputs(read_inputs(spark, folder), keep=True))


def amount_guessing_elapsed_hits(spark: SparkSession, folder: str) -> DataFrame:
    return amount_guessing_rule(rule_inputs(read_inputs(spark, folder), keep=True), gap=rules.ELAPSED)


def all_fraud_hits(spark: SparkSession, folder: str) -> DataFrame:
    return fraud_hits(rule_inputs(read_inputs(spark, folder), keep=True))


def fraud_hit_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """For investigators: every hit with the transactions that triggered it."""
    return hit_evidence(rule_inputs(read_inputs(spark, folder), keep=True))


def transactions_with_owner(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with its card, account and client details."""
    inp = read_inputs(spark, folder)
    txns = read_transactions(inp.txn_feed).select(*TRANSACTION_COLUMNS)
    return enrich_with_owner(txns, inp.cards, inp.accounts, inp.holders, inp.cards.count())


def transactions_with_terminal(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction with the type and city of its terminal in the newest snapshot."""
    inp = read_inputs(spark, folder)
    txns = read_transactions(inp.txn_feed).select("trans_id", "trans_date", "terminal")
    terms = latest_file_rows(inp.terminal_snapshots, TERMINALS, "snapshot_date")
    return enrich_with_terminal(txns, terms).select("trans_id", "trans_date", "terminal", "terminal_type", "terminal_city")


def next_event_per_passport(spark: SparkSession, folder: str) -> DataFrame:
    """For each owned transaction at a known terminal, the passport's next such transaction."""
    ri = rule_inputs(read_inputs(spark, folder))
    seq = previous_rows(
        ri.owned_at_terminals,
        key="passport_num",
        order=rules.SEQUENCE_ORDER + rules.TERMINAL_TIEBREAK,
        columns=["trans_date", "terminal_city"],
        depth=1,
        descending=True,
        chunks=ri.chunk_plans()[1],
    )
    return seq.select(
        "trans_id",
        "passport_num",
        "trans_date",
        "terminal_city",
        F.col("prev_trans_date_1").alias("next_trans_date"),
        F.col("prev_terminal_city_1").alias("next_city"),
        seconds_between("trans_date", "prev_trans_date_1").alias("gap_seconds"),
    )


def previous_events_per_card(spark: SparkSession, folder: str) -> DataFrame:
    """For each owned transaction, amount, time and result of the card's three previous ones."""
    ri = rule_inputs(read_inputs(spark, folder))
    seq = previous_rows(
        ri.owned,
        key="card_num",
        order=rules.SEQUENCE_ORDER,
        columns=["amt", "trans_date", "oper_result"],
        depth=3,
        chunks=ri.chunk_plans()[0],
    )
    cols = ["trans_id", "card_num", "trans_date", "amt", "oper_result"]
    for k in (1, 2, 3):
        cols += [f"prev_amt_{k}", f"prev_trans_date_{k}", f"prev_oper_result_{k}"]
    return seq.select(*cols)


def fraud_summary_by_rule_day(spark: SparkSession, folder: str) -> DataFrame:
    """Daily count of hits and distinct passports per rule."""
    hits = fraud_hits(rule_inputs(read_inputs(spark, folder), keep=True))
    return hits.groupBy(F.to_date("event_dt").alias("event_day"), "event_code").agg(
        F.first("event_type").alias("event_type"),
        F.count(F.lit(1)).alias("hits"),
        F.count_distinct("passport").alias("passports"),
    )


def multi_rule_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients (passport, name, phone) hit by two or more different rules."""
    hits = fraud_hits(rule_inputs(read_inputs(spark, folder), keep=True))
    grouped = hits.groupBy("passport", "fio", "phone").agg(
        F.sort_array(F.collect_set("event_code")).alias("codes"),
        F.count(F.lit(1)).alias("hits"),
        F.min("event_dt").alias("first_event"),
    )
    return grouped.where(F.size("codes") >= 2)


def unmatched_terminal_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Owned transactions whose terminal is not in the newest snapshot, with why."""
    inp = read_inputs(spark, folder)
    txns = read_transactions(inp.txn_feed).select(*TRANSACTION_COLUMNS)
    owned = owned_transactions(txns, card_profiles(inp.cards, inp.accounts, inp.holders), inp.cards.count())
    snaps = inp.terminal_snapshots
    current = latest_file_rows(snaps, TERMINALS, "snapshot_date").select(F.col("terminal_id").alias("_cur")).distinct()
    ever = routed(snaps, TERMINALS).select(F.col("terminal_id").alias("_ever")).distinct()
    missing = owned.join(current, owned["terminal"] == current["_cur"], "left_anti")
    tagged = missing.join(ever, missing["terminal"] == ever["_ever"], "left")
    status = (
        F.when(F.col("terminal").isNull(), F.lit("null"))
        .when(F.col("_ever").isNotNull(), F.lit("dropped"))
        .otherwise(F.lit("unknown"))
    )
    return tagged.select("trans_id", "trans_date", "card_num", "terminal", status.alias("status"))


# ---- the same results in DuckDB SQL ---------------------------------------------

# Typed transactions of routed transaction files.
TRANSACTIONS_SQL = r"""
SELECT CAST(transaction_id AS BIGINT) AS trans_id,
       CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d')
            THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
       card_num, oper_type,
       CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d+)?')
            THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(16,2)) END AS amt,
       oper_result, terminal,
       CAST(try_strptime(regexp_extract(file_name, '^transactions_(\d{8})\.txt$', 1), '%d%m%Y') AS DATE) AS file_date,
       file_name
FROM txn_feed
WHERE regexp_full_match(file_name, 'transactions_\d{8}\.txt')
  AND try_strptime(regexp_extract(file_name, '^transactions_(\d{8})\.txt$', 1), '%d%m%Y') IS NOT NULL
"""

# Earliest listing day per passport in routed blacklist files.
LISTING_SQL = r"""
SELECT passport AS passport_num, MIN(CAST(date AS DATE)) AS listed_dt
FROM blacklist_feed
WHERE regexp_full_match(file_name, 'passport_blacklist_\d{8}\.xlsx')
  AND try_strptime(regexp_extract(file_name, '^passport_blacklist_(\d{8})\.xlsx$', 1), '%d%m%Y') IS NOT NULL
  AND passport IS NOT NULL
GROUP BY passport
"""

# Rows of the newest routed terminals file.
CURRENT_TERMINALS_SQL = r"""
WITH r AS (
  SELECT *, CAST(try_strptime(regexp_extract(file_name, '^terminals_(\d{8})\.xlsx$', 1), '%d%m%Y') AS DATE) AS snapshot_date
  FROM terminal_snapshots WHERE regexp_full_match(file_name, 'terminals_\d{8}\.xlsx')
)
SELECT terminal_id, terminal_type, terminal_city, terminal_address FROM r
WHERE snapshot_date IS NOT NULL AND snapshot_date = (SELECT MAX(snapshot_date) FROM r)
"""

OWNED_SQL = f"""
SELECT t.trans_id, t.trans_date, t.card_num, t.oper_type, t.amt, t.oper_result, t.terminal,
       a.account_num, a.valid_to, h.client_id, h.passport_num, h.passport_valid_to,
       concat_ws(' ', h.last_name, h.first_name, h.patrinymic) AS fio, h.phone, l.listed_dt
FROM ({TRANSACTIONS_SQL}) t
JOIN cards c ON t.card_num = c.card_num
JOIN accounts a ON c.account_num = a.account_num
JOIN holders h ON a.client = h.client_id
LEFT JOIN ({LISTING_SQL}) l ON h.passport_num = l.passport_num
"""

_HIT = "trans_date AS event_dt, passport_num AS passport, fio, phone"

BLACKLISTED_PASSPORT_SQL = f"""
SELECT {_HIT}, 1 AS event_code, 'Заблокированный паспорт' AS event_type
FROM ({OWNED_SQL}) o WHERE trans_date >= CAST(listed_dt AS TIMESTAMP)
"""

EXPIRED_PASSPORT_SQL = f"""
SELECT {_HIT}, 2 AS event_code, 'Просроченный паспорт' AS event_type
FROM ({OWNED_SQL}) o WHERE trans_date >= CAST(passport_valid_to AS TIMESTAMP)
"""

INVALID_CONTRACT_SQL = f"""
SELECT {_HIT}, 3 AS event_code, 'Недействительный договор' AS event_type
FROM ({OWNED_SQL}) o WHERE trans_date >= CAST(valid_to AS TIMESTAMP)
"""

_ORDER = ("trans_date ASC NULLS LAST, trans_id ASC NULLS LAST, card_num ASC NULLS LAST, oper_type ASC NULLS LAST, "
          "amt ASC NULLS LAST, oper_result ASC NULLS LAST, terminal ASC NULLS LAST")
_TERM_ORDER = "terminal_type ASC NULLS LAST, terminal_city ASC NULLS LAST, terminal_address ASC NULLS LAST"


def _hops_sql(near: str) -> str:
    return f"""
WITH ot AS (
  SELECT o.*, ct.terminal_type, ct.terminal_city, ct.terminal_address
  FROM ({OWNED_SQL}) o JOIN ({CURRENT_TERMINALS_SQL}) ct ON o.terminal = ct.terminal_id
), s AS (
  SELECT *,
    lag(trans_date) OVER w AS p_date, lag(terminal_city) OVER w AS p_city,
    lag(fio) OVER w AS p_fio, lag(phone) OVER w AS p_phone
  FROM ot WINDOW w AS (PARTITION BY passport_num ORDER BY {_ORDER}, {_TERM_ORDER})
)
SELECT trans_date AS event_dt, passport_num AS passport, p_fio AS fio, p_phone AS phone
FROM (SELECT *, date_diff('second', p_date, trans_date) AS g FROM s) x
WHERE p_city <> terminal_city AND {near}
"""


CITY_HOP_ALL_SQL = f"""
SELECT *, 4 AS event_code, 'Операции в разных городах' AS event_type
FROM ({_hops_sql("(g // 3600) % 24 <= 1")}) h
"""

CITY_HOP_SQL = f"""
SELECT MIN(event_dt) AS event_dt, passport, fio, phone, 4 AS event_code, 'Операции в разных городах' AS event_type
FROM ({_hops_sql("(g // 3600) % 24 <= 1")}) h GROUP BY passport, fio, phone
"""

CITY_HOP_ELAPSED_SQL = f"""
SELECT MIN(event_dt) AS event_dt, passport, fio, phone, 4 AS event_code, 'Операции в разных городах' AS event_type
FROM ({_hops_sql("g <= 3600")}) h GROUP BY passport, fio, phone
"""


def _guessing_sql(near: str) -> str:
    def n(a: str, b: str) -> str:
        return near.format(g=f"date_diff('second', {a}, {b})")

    return f"""
WITH s AS (
  SELECT *,
    lag(amt, 1) OVER w AS a1, lag(amt, 2) OVER w AS a2, lag(amt, 3) OVER w AS a3,
    lag(trans_date, 1) OVER w AS d1, lag(trans_date, 2) OVER w AS d2, lag(trans_date, 3) OVER w AS d3,
    lag(oper_result, 1) OVER w AS r1, lag(oper_result, 2) OVER w AS r2, lag(oper_result, 3) OVER w AS r3
  FROM ({OWNED_SQL}) o WINDOW w AS (PARTITION BY card_num ORDER BY {_ORDER})
)
SELECT {_HIT}, 5 AS event_code, 'Подбор суммы' AS event_type FROM s
WHERE r3 = 'REJECT' AND r2 = 'REJECT' AND r1 = 'REJECT' AND oper_result = 'SUCCESS'
  AND a3 > a2 AND a2 > a1 AND a1 > amt AND oper_type IN ('WITHDRAW', 'PAYMENT')
  AND {n('d3', 'd2')} AND {n('d2', 'd1')} AND {n('d1', 'trans_date')}
"""


AMOUNT_GUESSING_SQL = _guessing_sql("(({g}) // 60) % 60 <= 20")
AMOUNT_GUESSING_ELAPSED_SQL = _guessing_sql("({g}) <= 1200")

FRAUD_HITS_SQL = " UNION ALL ".join(
    f"SELECT event_dt, passport, fio, phone, event_code, event_type FROM ({q}) q{i}"
    for i, q in enumerate(
        [BLACKLISTED_PASSPORT_SQL, EXPIRED_PASSPORT_SQL, INVALID_CONTRACT_SQL, CITY_HOP_SQL, AMOUNT_GUESSING_SQL]
    )
)

ENRICH_WITH_OWNER_SQL = f"""
SELECT trans_id, trans_date, card_num, amt, account_num, valid_to, client_id, passport_num,
       passport_valid_to, fio, phone FROM ({OWNED_SQL}) o
"""

ENRICH_WITH_TERMINAL_SQL = f"""
SELECT t.trans_id, t.trans_date, t.terminal, ct.terminal_type, ct.terminal_city
FROM ({TRANSACTIONS_SQL}) t JOIN ({CURRENT_TERMINALS_SQL}) ct ON t.terminal = ct.terminal_id
"""

NEXT_EVENT_SQL = f"""
WITH ot AS (
  SELECT o.*, ct.terminal_type, ct.terminal_city, ct.terminal_address
  FROM ({OWNED_SQL}) o JOIN ({CURRENT_TERMINALS_SQL}) ct ON o.terminal = ct.terminal_id
)
SELECT trans_id, passport_num, trans_date, terminal_city,
       lead(trans_date) OVER w AS next_trans_date, lead(terminal_city) OVER w AS next_city,
       date_diff('second', trans_date, lead(trans_date) OVER w) AS gap_seconds
FROM ot WINDOW w AS (PARTITION BY passport_num ORDER BY {_ORDER}, {_TERM_ORDER})
"""

PREVIOUS_EVENTS_SQL = f"""
SELECT trans_id, card_num, trans_date, amt, oper_result,
  lag(amt, 1) OVER w AS prev_amt_1, lag(trans_date, 1) OVER w AS prev_trans_date_1, lag(oper_result, 1) OVER w AS prev_oper_result_1,
  lag(amt, 2) OVER w AS prev_amt_2, lag(trans_date, 2) OVER w AS prev_trans_date_2, lag(oper_result, 2) OVER w AS prev_oper_result_2,
  lag(amt, 3) OVER w AS prev_amt_3, lag(trans_date, 3) OVER w AS prev_trans_date_3, lag(oper_result, 3) OVER w AS prev_oper_result_3
FROM ({OWNED_SQL}) o WINDOW w AS (PARTITION BY card_num ORDER BY {_ORDER})
"""

SUMMARY_BY_RULE_DAY_SQL = f"""
SELECT CAST(event_dt AS DATE) AS event_day, event_code, any_value(event_type) AS event_type,
       COUNT(*) AS hits, COUNT(DISTINCT passport) AS passports
FROM ({FRAUD_HITS_SQL}) h GROUP BY 1, 2
"""

MULTI_RULE_CLIENTS_SQL = f"""
SELECT passport, fio, phone, list_sort(list(DISTINCT event_code)) AS codes, COUNT(*) AS hits, MIN(event_dt) AS first_event
FROM ({FRAUD_HITS_SQL}) h GROUP BY passport, fio, phone HAVING COUNT(DISTINCT event_code) >= 2
"""

UNMATCHED_TERMINAL_SQL = f"""
WITH o AS ({OWNED_SQL}),
ever AS (
  SELECT DISTINCT terminal_id FROM terminal_snapshots
  WHERE regexp_full_match(file_name, 'terminals_\\d{{8}}\\.xlsx')
    AND try_strptime(regexp_extract(file_name, '^terminals_(\\d{{8}})\\.xlsx$', 1), '%d%m%Y') IS NOT NULL
)
SELECT trans_id, trans_date, card_num, terminal,
       CASE WHEN terminal IS NULL THEN 'null'
            WHEN terminal IN (SELECT terminal_id FROM ever) THEN 'dropped' ELSE 'unknown' END AS status
FROM o WHERE terminal IS NULL OR terminal NOT IN (SELECT terminal_id FROM ({CURRENT_TERMINALS_SQL}) c WHERE terminal_id IS NOT NULL)
"""
