"""Warehouse vocabulary: table names, typed schemas, constants and labels.

Every table the warehouse stores has one flat ``StructType`` here.  Column
names follow the warehouse's own naming (including the historical spelling
``patrinymic``) so that downstream consumers see the columns they expect.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import types as T

# Open end of a history version: 2999-12-31 23:59:59.
SENTINEL = _dt.datetime(2999, 12, 31, 23, 59, 59)
SENTINEL_SQL = "TIMESTAMP_NTZ '2999-12-31 23:59:59'"
# Freshness value of a table that was never loaded.
NEVER_LOADED = _dt.datetime(1900, 1, 1, 0, 0, 0)
# Start of the seed versions: clients and accounts, then cards.
SEED_FROM_CLIENTS = _dt.datetime(1900, 1, 1, 0, 0, 0)
SEED_FROM_CARDS = _dt.datetime(2001, 1, 1, 0, 0, 0)

# Allowed values of the enumerated columns.
OPER_TYPES = ("PAYMENT", "DEPOSIT", "WITHDRAW")
OPER_RESULTS = ("SUCCESS", "REJECT")
TERMINAL_TYPES = ("ATM", "POS")

# Fraud rule codes and their report labels (report output data, kept verbatim).
EVENT_TYPES = {
    1: "Заблокированный паспорт",  # blocked passport
    2: "Просроченный паспорт",  # expired passport
    3: "Недействительный договор",  # invalid contract
    4: "Операции в разных городах",  # operations in different cities
    5: "Подбор суммы",  # amount guessing
}

# Maximum character lengths of the warehouse's varchar columns.
TXN_LENGTHS = {"card_num": 19, "oper_type": 10, "oper_result": 7, "terminal": 5}
TERMINAL_LENGTHS = {"terminal_id": 5, "terminal_type": 3, "terminal_city": 128, "terminal_address": 128}
BLACKLIST_LENGTHS = {"passport": 11}
HOLDER_LENGTHS = {
    "client_id": 8,
    "last_name": 128,
    "first_name": 128,
    "patrinymic": 128,
    "passport_num": 11,
    "phone": 16,
}
ACCOUNT_LENGTHS = {"account_num": 20, "client": 8}
CARD_LENGTHS = {"card_num": 19, "account_num": 20}

# Warehouse table names as recorded in the freshness table.
FACT_TRANSACTIONS = "DWH_FACT_TRANSACTIONS"
FACT_BLACKLIST = "DWH_FACT_PASSPORT_BLACKLIST"
DIM_TERMINALS = "DWH_DIM_TERMINALS_HIST"
DIM_CARDS = "DWH_DIM_CARDS_HIST"
DIM_ACCOUNTS = "DWH_DIM_ACCOUNTS_HIST"
DIM_CLIENTS = "DWH_DIM_CLIENTS_HIST"
REPORT = "REP_FRAUD"
METADATA = "META_DATA"
FRESHNESS_TABLES = (
    FACT_TRANSACTIONS,
    FACT_BLACKLIST,
    DIM_TERMINALS,
    DIM_CARDS,
    DIM_ACCOUNTS,
    DIM_CLIENTS,
    REPORT,
)

HISTORY_FIELDS = [
    T.StructField("effective_from", T.TimestampNTZType()),
    T.StructField("effective_to", T.TimestampNTZType()),
    T.StructField("deleted_flg", T.IntegerType()),
]

TRANSACTION = T.StructType(
    [
        T.StructField("trans_id", T.LongType()),
        T.StructField("trans_date", T.TimestampNTZType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("amt", T.DecimalType(16, 2)),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION.fields]

TERMINAL = T.StructType(
    [
        T.StructField("terminal_id", T.StringType()),
        T.StructField("terminal_type", T.StringType()),
        T.StructField("terminal_city", T.StringType()),
        T.StructField("terminal_address", T.StringType()),
    ]
)
TERMINAL_ATTRS = ["terminal_type", "terminal_city", "terminal_address"]
TERMINAL_HISTORY = T.StructType(TERMINAL.fields + HISTORY_FIELDS)
TERMINAL_HISTORY_COLUMNS = [f.name for f in TERMINAL_HISTORY.fields]

CLIENT = T.StructType(
    [
        T.StructField("client_id", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("patrinymic", T.StringType()),
        T.StructField("date_of_birth", T.DateType()),
        T.StructField("passport_num", T.StringType()),
        T.StructField("passport_valid_to", T.DateType()),
        T.StructField("phone", T.StringType()),
    ]
)
ACCOUNT = T.StructType(
    [
        T.StructField("account_num", T.StringType()),
        T.StructField("valid_to", T.DateType()),
        T.StructField("client", T.StringType()),
    ]
)
CARD = T.StructType(
    [
        T.StructField("card_num", T.StringType()),
        T.StructField("account_num", T.StringType()),
    ]
)
CLIENT_HISTORY = T.StructType(CLIENT.fields + HISTORY_FIELDS)
ACCOUNT_HISTORY = T.StructType(ACCOUNT.fields + HISTORY_FIELDS)
CARD_HISTORY = T.StructType(CARD.fields + HISTORY_FIELDS)

BLACKLIST = T.StructType(
    [
        T.StructField("passport_num", T.StringType()),
        T.StructField("entry_dt", T.DateType()),
    ]
)

FRESHNESS = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("last_update", T.TimestampNTZType()),
    ]
)

HIT = T.StructType(
    [
        T.StructField("event_dt", T.TimestampNTZType()),
        T.StructField("passport", T.StringType()),
        T.StructField("fio", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("event_code", T.IntegerType()),
        T.StructField("event_type", T.StringType()),
    ]
)
HIT_COLUMNS = [f.name for f in HIT.fields]
REPORT_ROW = T.StructType(HIT.fields + [T.StructField("report_dt", T.TimestampNTZType())])
REPORT_COLUMNS = [f.name for f in REPORT_ROW.fields]

# Raw feed shapes: what the daily files hold once read as text.
TXN_FEED = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("transaction_date", T.StringType()),
        T.StructField("card_num", T.StringType()),
        T.StructField("oper_type", T.StringType()),
        T.StructField("amount", T.StringType()),
        T.StructField("oper_result", T.StringType()),
        T.StructField("terminal", T.StringType()),
        T.StructField("file_name", T.StringType()),
    ]
)
TERMINAL_FEED = T.StructType(TERMINAL.fields + [T.StructField("file_name", T.StringType())])
BLACKLIST_FEED = T.StructType(
    [
        T.StructField("passport", T.StringType()),
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("file_name", T.StringType()),
    ]
)
