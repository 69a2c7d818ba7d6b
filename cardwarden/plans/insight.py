"""Jobs for the people who work with the warehouse: statements, investigations and the record of deliveries.

Each job takes ``(spark, folder)`` with the input tables in ``folder``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwarden.operators.sequence import running_totals
from cardwarden.plans import loads as L
from cardwarden.plans.fraud import RuleInputs, rule_inputs
from cardwarden.plans.tables import read_inputs, stored
from cardwarden.plans.warehouse import Warehouse
from cardwarden.session import fresh_dir
from cardwarden.sources import feeds


def statement_lines(fact: DataFrame, cards: DataFrame) -> DataFrame:
    """Successful operations of every account over all its cards, numbered, with the running total.

    Deposits add, payments and withdrawals take away.  Rows without type,
    amount or a known account give no line.
    """
    accounts = cards.where("account_num is not null").select("card_num", "account_num")
    change = F.when(F.col("oper_type") == "DEPOSIT", F.col("amt")).otherwise(-F.col("amt")).cast("decimal(16,2)")
    lines = fact.where("oper_result = 'SUCCESS' and oper_type is not null and amt is not null").join(accounts, "card_num").select(
        "account_num", "trans_id", "trans_date", "card_num", "oper_type", change.alias("change"))
    # Stored, since hot accounts are looked for before the totals are made.
    return running_totals(stored(lines, "statement-lines"), "account_num", ["trans_date", "trans_id"], "change", "decimal(26,2)").select(
        "account_num", "line", "trans_id", "trans_date", "card_num", "oper_type", "change", "total")


def account_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Statement of every account over all loaded transactions."""
    inp = read_inputs(spark, folder)
    return statement_lines(L.load_transaction_files(inp.txn_feed, inp.cards)[0], inp.cards)


def compromise_points(ri: RuleInputs) -> DataFrame:
    """Per terminal: its cards, and how many of them were used there before they were misused elsewhere.

    A card's misuse begins with the first transaction of its first run of
    amount guessing.  A terminal with a large share of such cards is where card
    data may have been stolen.
    """
    dates = ["prev_trans_date_3", "prev_trans_date_2", "prev_trans_date_1"]
    misused = ri.guessed_amounts().groupBy("card_num").agg(F.min(F.least("trans_date", *dates)).alias("began"))
    # Dealt out first, so that no task counts more than its share of the pairs.
    uses = ri.owned.where("terminal is not null and trans_date is not null").select("terminal", "card_num", "trans_date").repartition(ri.tasks, "card_num", "terminal")
    exposed = F.when(F.col("trans_date") < F.col("began"), F.col("trans_date"))
    per_card = uses.join(F.broadcast(misused), "card_num", "left").groupBy("terminal", "card_num").agg(F.min(exposed).alias("first"), F.max(exposed).alias("last"))
    return per_card.groupBy("terminal").agg(
        F.count("*").alias("cards"), F.count("first").alias("exposed_cards"), (F.count("first") / F.count("*")).alias("share"),
        F.min("first").alias("first_exposure"), F.max("last").alias("last_exposure"))


def common_points_of_compromise(spark: SparkSession, folder: str) -> DataFrame:
    """Terminals with their share of later misused cards, over everything delivered."""
    return compromise_points(rule_inputs(read_inputs(spark, folder), keep=True))


def phone_number(phone: Column | str) -> Column:
    """The digits of a phone number, with the country code 7 for a leading 8; null without digits."""
    digits = F.nullif(F.regexp_replace(phone, "[^0-9]", ""), F.lit(""))
    return F.when(digits.rlike("^8[0-9]{10}$"), F.concat(F.lit("7"), F.substring(digits, 2, 10))).otherwise(digits)


def linked_groups(holders: DataFrame) -> DataFrame:
    """(client_id, group_id) of clients tied by a shared passport or phone, directly or through others.

    Every round hands the smallest client id on through each shared passport
    and phone, and then along the groups found so far, which shortens long
    chains.
    """
    ties = F.array(F.concat(F.lit("passport "), "passport_num"), F.concat(F.lit("phone "), phone_number("phone")))
    members = holders.select("client_id", F.explode(ties).alias("tie")).where("tie is not null").distinct()
    shared = members.groupBy("tie").count().where("count > 1").select("tie")
    members = stored(members.join(shared, "tie", "left_semi"), "client-ties")
    groups = members.select("client_id", F.col("client_id").alias("group_id")).distinct()
    while True:
        groups = stored(groups, "client-groups")
        smallest = members.join(groups, "client_id").groupBy("tie").agg(F.min("group_id").alias("group_id"))
        near = members.join(smallest, "tie").groupBy("client_id").agg(F.min("group_id").alias("group_id"))
        ahead = near.select(F.col("client_id").alias("group_id"), F.col("group_id").alias("_next"))
        moved = near.join(ahead, "group_id").select("client_id", F.least("group_id", "_next").alias("group_id"))
        if moved.exceptAll(groups).isEmpty():
            return groups
        groups = moved


def linked_clients(spark: SparkSession, folder: str) -> DataFrame:
    """Clients in groups of two or more, with the group's size and number of blacklisted passports."""
    inp = read_inputs(spark, folder)
    listed = L.load_blacklist_files(inp.blacklist_feed)[0].select("passport_num")
    groups = linked_groups(inp.holders)
    passports = groups.join(inp.holders.select("client_id", "passport_num"), "client_id").join(listed, "passport_num").groupBy("group_id").agg(
        F.count_distinct("passport_num").alias("listed_passports"))
    sizes = groups.groupBy("group_id").agg(F.count("*").alias("clients"))
    return groups.join(sizes, "group_id").join(passports, "group_id", "left").select(
        "client_id", "group_id", "clients", F.coalesce("listed_passports", F.lit(0)).cast("bigint").alias("listed_passports"))


def ledger(w: Warehouse, routed_files: DataFrame) -> DataFrame:
    """For every feed and day between the first and the last file: the file's verdict, its rows and the rows it added.

    ``routed_files`` has one row per delivered file (see :func:`feeds.route_feed_files`).
    """
    tables = {feeds.TRANSACTIONS: w.fact(by_run=True), feeds.TERMINALS: w.terminal_history(by_run=True), feeds.BLACKLIST: w.blacklist(by_run=True)}
    added = reduce(DataFrame.unionByName, [table.groupBy(F.lit(feed).alias("feed"), F.to_date(F.substring("run", 8, 10)).alias("day")).agg(
        F.count("*").alias("added")) for feed, table in tables.items()])
    days = routed_files.agg(F.min("file_date").alias("_from"), F.max("file_date").alias("_to")).where("_from is not null").select(
        F.explode(F.sequence("_from", "_to")).alias("day"), F.array(*map(F.lit, feeds.FEEDS)).alias("_feeds"))
    delivered = routed_files.select("file_name", "feed", F.col("file_date").alias("day"), F.col("rows").alias("delivered")).join(
        w.verdicts().select("file_name", "verdict"), "file_name", "left")
    return days.select("day", F.explode("_feeds").alias("feed")).join(delivered, ["feed", "day"], "left").join(added, ["feed", "day"], "left").select(
        "feed", "day", F.coalesce("verdict", F.lit("missing")).alias("status"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("delivered", "added")])


def delivery_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Load everything delivered, and list what came, what was accepted and what it added."""
    inp = read_inputs(spark, folder)
    w = Warehouse(spark, fresh_dir(spark, "ledger"))
    w.load({feed: inp.of(feed) for feed in feeds.FEEDS}, inp.cards)
    return ledger(w, feeds.route_feed_files(inp.txn_feed, inp.terminal_snapshots, inp.blacklist_feed))
