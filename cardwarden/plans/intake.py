"""Jobs over delivered files: routing, typed reads, staging and constraint checks.

Each job takes ``(spark, folder)`` with the input tables in ``folder``.
``*_SQL`` constants give the same results in DuckDB SQL over views named
after the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwarden.operators import validation as V
from cardwarden.operators.sequence import enough_tasks
from cardwarden.plans import loads as L
from cardwarden.plans.tables import read_inputs, stored
from cardwarden.schemas import (
    ACCOUNT_LENGTHS,
    BLACKLIST_LENGTHS,
    CARD_LENGTHS,
    HOLDER_LENGTHS,
    OPER_RESULTS,
    OPER_TYPES,
    TERMINAL_LENGTHS,
    TERMINAL_TYPES,
    TXN_LENGTHS,
)
from cardwarden.sources import feeds


def route_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    inp = read_inputs(spark, folder)
    return feeds.route_feed_files(inp.txn_feed, inp.terminal_snapshots, inp.blacklist_feed)


def read_transactions_csv(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_transactions(read_inputs(spark, folder).txn_feed).drop("file_name")


def read_terminals_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_terminals(read_inputs(spark, folder).terminal_snapshots).drop("file_name")


def read_blacklist_xlsx(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.read_blacklist(read_inputs(spark, folder).blacklist_feed).drop("file_name")


def stage_latest_files(spark: SparkSession, folder: str) -> DataFrame:
    return feeds.stage_latest_files(route_feed_files(spark, folder))


def _routed_all(inp):
    return (
        feeds.routed(inp.txn_feed, feeds.TRANSACTIONS),
        feeds.routed(inp.terminal_snapshots, feeds.TERMINALS),
        feeds.routed(inp.blacklist_feed, feeds.BLACKLIST),
    )


def check_domain(spark: SparkSession, folder: str) -> DataFrame:
    """Operation type, operation result and terminal type outside their sets."""
    txn, term, _ = _routed_all(read_inputs(spark, folder))
    return V.check_domain(txn, "txn_feed", {"oper_type": OPER_TYPES, "oper_result": OPER_RESULTS}).unionByName(
        V.check_domain(term, "terminal_snapshots", {"terminal_type": TERMINAL_TYPES})
    )


def check_types(spark: SparkSession, folder: str) -> DataFrame:
    """Unconvertible times and amounts, and values over their column's length."""
    inp = read_inputs(spark, folder)
    txn, term, bl = _routed_all(inp)
    parts = [
        V.check_types(txn, "txn_feed", timestamps=["transaction_date"], amounts=["amount"], lengths=TXN_LENGTHS),
        V.check_types(term, "terminal_snapshots", lengths=TERMINAL_LENGTHS),
        V.check_types(bl, "blacklist_feed", lengths=BLACKLIST_LENGTHS),
        V.check_types(inp.holders, "holders", lengths=HOLDER_LENGTHS),
        V.check_types(inp.accounts, "accounts", lengths=ACCOUNT_LENGTHS),
        V.check_types(inp.cards, "cards", lengths=CARD_LENGTHS),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Accounts without client, cards without account, transactions without card."""
    inp = read_inputs(spark, folder)
    txn = feeds.routed(inp.txn_feed, feeds.TRANSACTIONS)
    return (
        V.check_references(inp.accounts, "client", inp.holders, "client_id", "accounts")
        .unionByName(V.check_references(inp.cards, "account_num", inp.accounts, "account_num", "cards"))
        .unionByName(V.check_references(txn, "card_num", inp.cards, "card_num", "txn_feed"))
    )


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Null keys, keys repeated in a file, and transaction ids delivered in an earlier file."""
    txn, term, bl = _routed_all(read_inputs(spark, folder))
    parts = []
    for table, df, key in (("txn_feed", txn.where("transaction_id is null"), "transaction_id"), ("terminal_snapshots", term, "terminal_id"),
                           ("blacklist_feed", bl, "passport")):
        parts.append(V.key_problems(df, key, ["file_name"]).select(F.lit(table).alias("table_name"), "*"))
    # Most ids are different, so counting before the exchange would save nothing and hold them all in memory.
    ids = txn.where("transaction_id is not null").select("transaction_id", "file_date", "file_name").repartition(enough_tasks(txn, txn.count()), "transaction_id")
    per_file = ids.groupBy("transaction_id", "file_date", "file_name").agg(F.count(F.lit(1)).alias("occurrences"))
    first = F.min("file_date").over(Window.partitionBy("transaction_id"))
    kinds = F.array(F.when(F.col("occurrences") > 1, F.lit("within_file")), F.when(F.col("file_date") > F.col("_first"), F.lit("earlier_file")))
    repeated = per_file.withColumn("_first", first).select(
        F.lit("txn_feed").alias("table_name"), "file_name", F.col("transaction_id").cast("string").alias("key_value"),
        F.explode(F.array_compact(kinds)).alias("kind"), F.col("occurrences").cast("bigint"))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(repeated)


def validate_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per routed file, the verdict of its daily load and the first failing check; stored as an audit table."""
    inp = read_inputs(spark, folder)
    verdicts = (
        L.transaction_verdicts(inp.txn_feed, inp.cards)
        + L.terminal_verdicts(inp.terminal_snapshots)
        + L.blacklist_verdicts(inp.blacklist_feed)
    )
    return stored(L.verdict_frame(spark, verdicts), "file-verdicts")


def quarantine_bad_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows breaking a row-level rule, one row per reason; stored as a table for review."""
    inp = read_inputs(spark, folder)
    rows = feeds.routed(inp.txn_feed, feeds.TRANSACTIONS)
    flagged = L.transaction_row_flags(rows.withColumn("unreadable", L.unreadable()), inp.cards)
    in_file = rows.groupBy("file_name", "transaction_id").agg(F.count(F.lit(1)).alias("_n_in_file"))
    first = rows.where(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.min("file_date").alias("_first_date")
    )
    j = flagged.join(in_file, ["file_name", "transaction_id"], "left").join(first, "transaction_id", "left")
    dup = F.col("transaction_id").isNotNull() & (
        (F.col("_n_in_file") > 1) | (F.col("file_date") > F.col("_first_date"))
    )
    reasons = {
        "null_key": F.col("f_null_key"),
        "duplicate_key": dup,
        "orphan": F.col("f_orphan"),
        "domain": F.col("f_domain"),
        "type": F.col("f_type"),
        "length": F.col("f_length"),
    }
    picked = F.filter(F.array(*[F.when(flag, F.lit(name)) for name, flag in reasons.items()]), lambda x: x.isNotNull())
    return stored(j.select(
        "transaction_id", "file_name", F.explode(picked).alias("reason"),
        "transaction_date", "card_num", "oper_type", "amount", "oper_result", "terminal",
    ), "quarantined-rows")


def relisted_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Passports the blacklist files list with two or more distinct days."""
    bl = feeds.read_blacklist(read_inputs(spark, folder).blacklist_feed).where(F.col("passport_num").isNotNull())
    g = bl.groupBy(F.col("passport_num").alias("passport")).agg(
        F.min("entry_dt").alias("first_date"),
        F.max("entry_dt").alias("last_date"),
        F.count_distinct("entry_dt").alias("dates"),
        F.count_distinct("file_name").alias("files"),
    )
    return g.where(F.col("dates") >= 2)


def shared_passports(spark: SparkSession, folder: str) -> DataFrame:
    """Passport numbers recorded for more than one client."""
    h = read_inputs(spark, folder).holders.where(F.col("passport_num").isNotNull())
    g = h.groupBy("passport_num").agg(
        F.count(F.lit(1)).alias("holders"), F.sort_array(F.collect_list("client_id")).alias("client_ids")
    )
    return g.where(F.col("holders") >= 2)


def late_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions delivered in a later day's file than the day they happened."""
    t = feeds.read_transactions(read_inputs(spark, folder).txn_feed)
    late = t.where(F.col("trans_date").isNotNull() & (F.to_date("trans_date") < F.col("file_date")))
    return late.select(
        "trans_id", "trans_date", "file_name",
        F.datediff("file_date", F.to_date("trans_date")).cast("int").alias("days_late"),
    )


def redelivered_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered in more than one file, with the first file and whether all copies agree."""
    rows = feeds.routed(read_inputs(spark, folder).txn_feed, feeds.TRANSACTIONS).where(
        F.col("transaction_id").isNotNull()
    )
    content = F.struct("transaction_date", "card_num", "oper_type", "amount", "oper_result", "terminal")
    per_id = rows.groupBy("transaction_id").agg(
        F.count_distinct("file_name").alias("_files"),
        F.min_by("file_name", F.struct("file_date", "file_name")).alias("first_file"),
        (F.size(F.collect_set(content)) == 1).alias("identical"),
    ).where(F.col("_files") >= 2)
    files = rows.select("transaction_id", "file_name").distinct()
    return files.join(per_id, "transaction_id").select("transaction_id", "file_name", "first_file", "identical")


# ---- the same results in DuckDB SQL ---------------------------------------------


def _routed_sql(table: str, prefix: str, ext: str) -> str:
    pat = f"^{prefix}_(\\d{{8}})\\.{ext}$"
    return (
        f"(SELECT *, CAST(try_strptime(regexp_extract(file_name, '{pat}', 1), '%d%m%Y') AS DATE) AS file_date "
        f"FROM {table} WHERE regexp_matches(file_name, '{pat}') "
        f"AND try_strptime(regexp_extract(file_name, '{pat}', 1), '%d%m%Y') IS NOT NULL)"
    )


TXN_ROUTED_SQL = _routed_sql("txn_feed", "transactions", "txt")
TERM_ROUTED_SQL = _routed_sql("terminal_snapshots", "terminals", "xlsx")
BL_ROUTED_SQL = _routed_sql("blacklist_feed", "passport_blacklist", "xlsx")

ROUTE_FEED_FILES_SQL = f"""
SELECT file_name, 'transactions' AS feed, file_date, COUNT(*) AS rows FROM {TXN_ROUTED_SQL} t GROUP BY ALL
UNION ALL SELECT file_name, 'terminals', file_date, COUNT(*) FROM {TERM_ROUTED_SQL} t GROUP BY ALL
UNION ALL SELECT file_name, 'passport_blacklist', file_date, COUNT(*) FROM {BL_ROUTED_SQL} t GROUP BY ALL
"""

STAGE_LATEST_FILES_SQL = f"""
SELECT feed, arg_max(file_name, file_date) AS file_name, MAX(file_date) AS file_date,
       arg_max(rows, file_date) AS row_count
FROM ({ROUTE_FEED_FILES_SQL}) r GROUP BY feed
"""

READ_TERMINALS_SQL = f"""
SELECT terminal_id, terminal_type, terminal_city, terminal_address, file_date AS snapshot_date FROM {TERM_ROUTED_SQL} t
"""

READ_BLACKLIST_SQL = f"""
SELECT passport AS passport_num, CAST(date AS DATE) AS entry_dt, file_date FROM {BL_ROUTED_SQL} b
"""

CHECK_DOMAIN_SQL = f"""
SELECT 'txn_feed' AS table_name, file_name, 'oper_type' AS column_name, oper_type AS value FROM {TXN_ROUTED_SQL} t
WHERE oper_type IS NOT NULL AND oper_type NOT IN ('PAYMENT', 'DEPOSIT', 'WITHDRAW')
UNION ALL
SELECT 'txn_feed', file_name, 'oper_result', oper_result FROM {TXN_ROUTED_SQL} t
WHERE oper_result IS NOT NULL AND oper_result NOT IN ('SUCCESS', 'REJECT')
UNION ALL
SELECT 'terminal_snapshots', file_name, 'terminal_type', terminal_type FROM {TERM_ROUTED_SQL} t
WHERE terminal_type IS NOT NULL AND terminal_type NOT IN ('ATM', 'POS')
"""


def _len_sql(table: str, source: str, lengths: dict[str, int], file_col: str = "file_name") -> list[str]:
    return [
        f"SELECT '{table}' AS table_name, {file_col} AS file_name, '{c}' AS column_name, CAST({c} AS VARCHAR) AS value "
        f"FROM {source} s WHERE length({c}) > {n}"
        for c, n in lengths.items()
    ]


_TS = r"regexp_full_match(transaction_date, '\d{4}-\d{2}-\d{2} \d{2}:[0-5]\d:[0-5]\d') AND try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL"
CHECK_TYPES_SQL = " UNION ALL ".join(
    [
        f"SELECT 'txn_feed' AS table_name, file_name, 'transaction_date' AS column_name, transaction_date AS value "
        f"FROM {TXN_ROUTED_SQL} t WHERE transaction_date IS NOT NULL AND NOT ({_TS})",
        f"SELECT 'txn_feed', file_name, 'amount', amount FROM {TXN_ROUTED_SQL} t "
        r"WHERE amount IS NOT NULL AND NOT regexp_full_match(amount, '-?\d+([.,]\d+)?')",
    ]
    + _len_sql("txn_feed", TXN_ROUTED_SQL, TXN_LENGTHS)
    + _len_sql("terminal_snapshots", TERM_ROUTED_SQL, TERMINAL_LENGTHS)
    + _len_sql("blacklist_feed", BL_ROUTED_SQL, BLACKLIST_LENGTHS)
    + _len_sql("holders", "holders", HOLDER_LENGTHS, "NULL")
    + _len_sql("accounts", "accounts", ACCOUNT_LENGTHS, "NULL")
    + _len_sql("cards", "cards", CARD_LENGTHS, "NULL")
)

CHECK_REFERENCES_SQL = f"""
SELECT 'accounts' AS child_table, 'client' AS child_column, client AS value, NULL AS file_name FROM accounts
WHERE client IS NOT NULL AND client NOT IN (SELECT client_id FROM holders WHERE client_id IS NOT NULL)
UNION ALL
SELECT 'cards', 'account_num', account_num, NULL FROM cards
WHERE account_num IS NOT NULL AND account_num NOT IN (SELECT account_num FROM accounts WHERE account_num IS NOT NULL)
UNION ALL
SELECT 'txn_feed', 'card_num', card_num, file_name FROM {TXN_ROUTED_SQL} t
WHERE card_num IS NOT NULL AND card_num NOT IN (SELECT card_num FROM cards WHERE card_num IS NOT NULL)
"""

CHECK_UNIQUE_SQL = f"""
WITH k AS (
  SELECT 'txn_feed' AS table_name, file_name, CAST(transaction_id AS VARCHAR) AS key_value, COUNT(*) AS n
  FROM {TXN_ROUTED_SQL} t GROUP BY ALL
  UNION ALL SELECT 'terminal_snapshots', file_name, terminal_id, COUNT(*) FROM {TERM_ROUTED_SQL} t GROUP BY ALL
  UNION ALL SELECT 'blacklist_feed', file_name, passport, COUNT(*) FROM {BL_ROUTED_SQL} t GROUP BY ALL
), f AS (
  SELECT transaction_id, file_name, file_date, COUNT(*) AS n FROM {TXN_ROUTED_SQL} t
  WHERE transaction_id IS NOT NULL GROUP BY ALL
)
SELECT table_name, file_name, key_value, CASE WHEN key_value IS NULL THEN 'null' ELSE 'within_file' END AS kind,
       n AS occurrences FROM k WHERE key_value IS NULL OR n > 1
UNION ALL
SELECT 'txn_feed', file_name, CAST(transaction_id AS VARCHAR), 'earlier_file', n FROM f
WHERE file_date > (SELECT MIN(file_date) FROM f f2 WHERE f2.transaction_id = f.transaction_id)
"""

RELISTED_PASSPORTS_SQL = f"""
SELECT passport, MIN(CAST(date AS DATE)) AS first_date, MAX(CAST(date AS DATE)) AS last_date,
       COUNT(DISTINCT CAST(date AS DATE)) AS dates, COUNT(DISTINCT file_name) AS files
FROM {BL_ROUTED_SQL} b WHERE passport IS NOT NULL GROUP BY passport HAVING COUNT(DISTINCT CAST(date AS DATE)) >= 2
"""

SHARED_PASSPORTS_SQL = """
SELECT passport_num, COUNT(*) AS holders, list_sort(list(client_id)) AS client_ids
FROM holders WHERE passport_num IS NOT NULL GROUP BY passport_num HAVING COUNT(*) >= 2
"""


def _typed(routed_sql: str) -> str:
    return rf"""
SELECT CAST(transaction_id AS BIGINT) AS trans_id,
       CASE WHEN regexp_full_match(transaction_date, '\d{{4}}-\d{{2}}-\d{{2}} \d{{2}}:[0-5]\d:[0-5]\d')
            THEN try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') END AS trans_date,
       card_num, oper_type,
       CASE WHEN regexp_full_match(amount, '-?\d+([.,]\d+)?')
            THEN TRY_CAST(replace(amount, ',', '.') AS DECIMAL(16,2)) END AS amt,
       oper_result, terminal, file_date, file_name
FROM {routed_sql} r
"""


TYPED_TXN_SQL = _typed(TXN_ROUTED_SQL)
READ_TRANSACTIONS_SQL = f"SELECT trans_id, trans_date, card_num, oper_type, amt, oper_result, terminal, file_date FROM ({TYPED_TXN_SQL}) q"

LATE_TRANSACTIONS_SQL = f"""
SELECT trans_id, trans_date, file_name, CAST(date_diff('day', CAST(trans_date AS DATE), file_date) AS INTEGER) AS days_late
FROM ({TYPED_TXN_SQL}) q WHERE trans_date IS NOT NULL AND CAST(trans_date AS DATE) < file_date
"""

REDELIVERED_TRANSACTIONS_SQL = f"""
WITH r AS (SELECT * FROM {TXN_ROUTED_SQL} t WHERE transaction_id IS NOT NULL),
ids AS (
  SELECT transaction_id, arg_min(file_name, (file_date, file_name)) AS first_file,
         COUNT(DISTINCT (transaction_date, card_num, oper_type, amount, oper_result, terminal)) = 1 AS identical
  FROM r GROUP BY transaction_id HAVING COUNT(DISTINCT file_name) >= 2
)
SELECT DISTINCT r.transaction_id, r.file_name, ids.first_file, ids.identical FROM r JOIN ids USING (transaction_id)
"""

QUARANTINE_SQL = f"""
WITH r AS (SELECT * FROM {TXN_ROUTED_SQL} t),
n AS (SELECT file_name, transaction_id, COUNT(*) AS c FROM r GROUP BY ALL),
fst AS (SELECT transaction_id, MIN(file_date) AS d FROM r WHERE transaction_id IS NOT NULL GROUP BY ALL),
x AS (
  SELECT r.*,
    r.transaction_id IS NULL AS f_null,
    r.transaction_id IS NOT NULL AND (n.c > 1 OR r.file_date > fst.d) AS f_dup,
    r.card_num IS NOT NULL AND r.card_num NOT IN (SELECT card_num FROM cards WHERE card_num IS NOT NULL) AS f_orphan,
    (r.oper_type IS NOT NULL AND r.oper_type NOT IN ('PAYMENT', 'DEPOSIT', 'WITHDRAW'))
      OR (r.oper_result IS NOT NULL AND r.oper_result NOT IN ('SUCCESS', 'REJECT')) AS f_domain,
    (r.transaction_date IS NOT NULL AND NOT coalesce(regexp_full_match(r.transaction_date, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:[0-5]\\d:[0-5]\\d')
        AND try_strptime(r.transaction_date, '%Y-%m-%d %H:%M:%S') IS NOT NULL, false))
      OR (r.amount IS NOT NULL AND NOT coalesce(regexp_full_match(r.amount, '-?\\d+([.,]\\d+)?')
        AND TRY_CAST(replace(r.amount, ',', '.') AS DECIMAL(16,2)) IS NOT NULL, false)) AS f_type,
    coalesce(length(r.card_num) > 19, false) OR coalesce(length(r.terminal) > 5, false) AS f_length
  FROM r LEFT JOIN n ON r.file_name = n.file_name AND r.transaction_id IS NOT DISTINCT FROM n.transaction_id
  LEFT JOIN fst ON r.transaction_id = fst.transaction_id
)
SELECT transaction_id, file_name, reason, transaction_date, card_num, oper_type, amount, oper_result, terminal
FROM x, (VALUES ('null_key'), ('duplicate_key'), ('orphan'), ('domain'), ('type'), ('length')) v(reason)
WHERE (reason = 'null_key' AND f_null) OR (reason = 'duplicate_key' AND f_dup) OR (reason = 'orphan' AND f_orphan)
   OR (reason = 'domain' AND f_domain) OR (reason = 'type' AND f_type) OR (reason = 'length' AND f_length)
"""
