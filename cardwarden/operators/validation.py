"""Constraint checks of the warehouse, as queries that return violations.

Parquet tables enforce no CHECK, PRIMARY KEY or FOREIGN KEY clauses, so each
constraint is a query.  Loads run them first and reject a whole file (or the
whole seed) when any violation exists.  All checks are per-row predicates,
grouped counts or anti joins: they distribute like any other query.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwarden.functions.columns import parse_amount, parse_timestamp, text_length

VIOLATION_COLUMNS = ["table_name", "file_name", "column_name", "value"]


def _file_col(df: DataFrame) -> Column:
    return F.col("file_name") if "file_name" in df.columns else F.lit(None).cast("string")


def _melt(df: DataFrame, table: str, checks: Mapping[str, Column]) -> DataFrame:
    """One row per (row, violated column): the checks map column name → violation flag."""
    items = [
        F.when(flag, F.struct(F.lit(col).alias("column_name"), F.col(col).cast("string").alias("value")))
        for col, flag in checks.items()
    ]
    exploded = df.select(
        _file_col(df).alias("file_name"),
        F.explode(F.filter(F.array(*items), lambda x: x.isNotNull())).alias("_v"),
    )
    return exploded.select(F.lit(table).alias("table_name"), "file_name", "_v.column_name", "_v.value")


def check_domain(df: DataFrame, table: str, allowed: Mapping[str, Sequence[str]]) -> DataFrame:
    """Values outside an enumerated set (exact text; null passes)."""
    checks = {c: F.col(c).isNotNull() & ~F.col(c).isin(*vals) for c, vals in allowed.items()}
    return _melt(df, table, checks)


def check_types(df: DataFrame, table: str, timestamps: Sequence[str] = (), amounts: Sequence[str] = (),
                lengths: Mapping[str, int] | None = None) -> DataFrame:
    """Values that do not convert to the warehouse type or exceed its length."""
    checks: dict[str, Column] = {}
    for c in timestamps:
        checks[c] = F.col(c).isNotNull() & parse_timestamp(c).isNull()
    for c in amounts:
        checks[c] = F.col(c).isNotNull() & parse_amount(c).isNull()
    for c, n in (lengths or {}).items():
        flag = text_length(c) > n
        checks[c] = flag if c not in checks else (checks[c] | flag)
    return _melt(df, table, checks)


def check_references(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str, table: str) -> DataFrame:
    """Child rows whose non-null key has no parent (exact match).

    The parent side is reduced to its distinct keys before the anti join.
    """
    keys = parent.select(F.col(parent_col).alias("_pk")).where(F.col("_pk").isNotNull()).distinct()
    orphans = child.where(F.col(child_col).isNotNull()).join(keys, F.col(child_col) == F.col("_pk"), "left_anti")
    return orphans.select(
        F.lit(table).alias("child_table"),
        F.lit(child_col).alias("child_column"),
        F.col(child_col).cast("string").alias("value"),
        _file_col(orphans).alias("file_name"),
    )


def key_problems(df: DataFrame, key: str, group: Sequence[str] = ()) -> DataFrame:
    """Null keys and keys repeated within a group (a file), with occurrence counts.

    Returns ``(*group, key_value, kind, occurrences)`` with kind ``null`` or
    ``within_file``.  Counting is a grouped aggregate with map-side combine.
    """
    counted = df.groupBy(*group, F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where(F.col("_key").isNull() | (F.col("occurrences") > 1))
    return bad.select(
        *group,
        F.col("_key").cast("string").alias("key_value"),
        F.when(F.col("_key").isNull(), F.lit("null")).otherwise(F.lit("within_file")).alias("kind"),
        F.col("occurrences").cast("bigint"),
    )
