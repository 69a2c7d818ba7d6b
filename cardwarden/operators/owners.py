"""Joins from transactions to their card, account and client, and to terminals.

The dimension joins run on the dimensions alone first (card → account →
client, plus the passport's blacklist date), giving one profile row per
card.  Transactions then need a single equi-join on ``card_num``: one
shuffle of the transactions at most, or none when Spark finds the profile
small enough to broadcast.  Hot cards on the transaction side are split by
adaptive skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardwarden.functions.columns import full_name, ntz_literal
from cardwarden.schemas import SENTINEL

PROFILE_COLUMNS = [
    "account_num",
    "valid_to",
    "client_id",
    "passport_num",
    "passport_valid_to",
    "fio",
    "phone",
]


def current_rows(dim: DataFrame) -> DataFrame:
    """Versions that are open and not deleted (all rows when there are no history columns)."""
    if "effective_to" not in dim.columns:
        return dim
    return dim.where((F.col("deleted_flg") == 0) & (F.col("effective_to") == ntz_literal(SENTINEL)))


def card_profiles(cards: DataFrame, accounts: DataFrame, holders: DataFrame, listing: DataFrame | None = None) -> DataFrame:
    """One row per card with its account and client details.

    ``listing`` (passport_num, listed_dt), when given, adds the date from
    which the holder's passport is blacklisted.
    """
    cards = current_rows(cards).select("card_num", "account_num")
    accounts = current_rows(accounts).select("account_num", "valid_to", F.col("client").alias("client_id"))
    holders = current_rows(holders).select(
        "client_id",
        "passport_num",
        "passport_valid_to",
        full_name("last_name", "first_name", "patrinymic").alias("fio"),
        "phone",
    )
    prof = cards.join(accounts, "account_num").join(holders, "client_id")
    cols = ["card_num"] + PROFILE_COLUMNS
    if listing is not None:
        prof = prof.join(listing, "passport_num", "left")
        cols.append("listed_dt")
    return prof.select(*cols)


def blacklist_listing(blacklist: DataFrame) -> DataFrame:
    """Earliest listing day per exact passport text; null passports ignored.

    Accepts rows with ``passport_num`` and ``entry_dt`` (raw feed rows or the
    stored blacklist).  Partially aggregated before the shuffle.
    """
    return (
        blacklist.where(F.col("passport_num").isNotNull())
        .groupBy("passport_num")
        .agg(F.min("entry_dt").alias("listed_dt"))
    )


# Largest profile table (one row per card) that is broadcast to every task.
MAX_BROADCAST_PROFILES = 200_000


def owned_transactions(txns: DataFrame, profiles: DataFrame, profile_rows: int | None = None) -> DataFrame:
    """Transactions with their card's profile; unknown and null cards drop out.

    ``profile_rows`` is an upper bound on the profile table's rows (the card
    count).  Within ``MAX_BROADCAST_PROFILES`` the profiles are broadcast, so
    the transactions are never shuffled for this join; beyond it Spark plans
    a shuffle join, with adaptive execution splitting hot cards.
    """
    if profile_rows is not None and profile_rows <= MAX_BROADCAST_PROFILES:
        profiles = F.broadcast(profiles)
    return txns.join(profiles, "card_num", "inner")


def enrich_with_owner(txns: DataFrame, cards: DataFrame, accounts: DataFrame, holders: DataFrame,
                      card_rows: int | None = None) -> DataFrame:
    """One row per owned transaction with its account and client details."""
    owned = owned_transactions(txns, card_profiles(cards, accounts, holders), card_rows)
    return owned.select("trans_id", "trans_date", "card_num", "amt", *PROFILE_COLUMNS)


def enrich_with_terminal(txns: DataFrame, terminals: DataFrame) -> DataFrame:
    """Transactions joined to terminal rows on ``terminal = terminal_id`` (exact text).

    A null or unlisted terminal drops the transaction; a terminal listed
    twice doubles it.  The terminal table is a fixed-size lookup table,
    so Spark's size-checked broadcast normally applies.  ``terminal_place``
    numbers the rows of a terminal in the order of their columns.
    """
    columns = ["terminal_type", "terminal_city", "terminal_address"]
    place = F.row_number().over(Window.partitionBy("terminal_id").orderBy(*[F.col(c).asc_nulls_last() for c in columns]))
    term = terminals.select("terminal_id", *columns, place.alias("terminal_place"))
    return txns.join(term, txns["terminal"] == term["terminal_id"], "inner").drop("terminal_id")
