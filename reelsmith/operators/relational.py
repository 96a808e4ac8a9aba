"""Keyed deduplication, joins and reconciliation of rival columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the row with the smallest ``order`` for each ``key``; null keys form one group.

    Written as ``row_number() == 1`` so Spark trims each group inside every input
    partition before the shuffle (a partial window group limit): a hot key,
    such as the null group, ships at most one row per partition.
    """
    rank = F.row_number().over(Window.partitionBy(key).orderBy(F.col(order).asc()))
    return df.withColumn("__rank", rank).filter(F.col("__rank") == 1).drop("__rank")


def later_copies(df: DataFrame, key: str, order: str, kept_name: str = "kept_order") -> DataFrame:
    """Rows that ``first_per_key`` drops, with the ``order`` of the row kept for their key.

    The smallest order per key comes from a map-side combined aggregate, then a
    null-safe equi-join brings it to every row; adaptive execution splits a
    skewed key's partition of the large side.
    """
    firsts = df.groupBy(key).agg(F.min(order).alias(kept_name))
    joined = df.join(firsts.withColumnRenamed(key, "__key"), F.col(key).eqNullSafe(F.col("__key")), "inner")
    return joined.filter(F.col(order) != F.col(kept_name)).drop("__key")


def suffix_clashes(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_left", "_right")
) -> tuple[DataFrame, DataFrame]:
    """Rename columns present on both sides (except the key) with the given suffixes."""
    clashes = (set(left.columns) & set(right.columns)) - {on}
    left = left.withColumnsRenamed({c: c + suffixes[0] for c in clashes})
    right = right.withColumnsRenamed({c: c + suffixes[1] for c in clashes})
    return left, right


def join_with_suffixes(
    left: DataFrame, right: DataFrame, on: str, suffixes: tuple[str, str] = ("_left", "_right"), how: str = "inner"
) -> DataFrame:
    """Equi-join on ``on``; only clashing names get suffixes. Null keys never match."""
    left, right = suffix_clashes(left, right, on, suffixes)
    return left.join(right, on, how)


def sentinel_fallback(value: Column, fallback: Column, sentinel=0) -> Column:
    """``fallback`` where ``value`` equals ``sentinel`` (even a null fallback); else ``value``.

    A null ``value`` stays null: it is unknown, not the sentinel.
    """
    return F.when(value == sentinel, fallback).otherwise(value)


def conflicting(condition: Column) -> Column:
    """True only when the condition is true; unknown (null) counts as not conflicting."""
    return F.coalesce(condition, F.lit(False))


def drop_conflicting_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows for which ``condition`` is true; rows where it is null survive."""
    return df.filter(~conflicting(condition))


def left_join_counts(
    left: DataFrame, counts: DataFrame, left_key: str, right_key: str, count_columns: Sequence[str], fill=0
) -> DataFrame:
    """Attach count columns to every left row; rows without counts get ``fill``."""
    joined = left.join(counts, left[left_key] == counts[right_key], "left").drop(counts[right_key])
    return joined.fillna(fill, subset=list(count_columns))


def drop_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Keep rows where ``column`` is present."""
    return df.filter(F.col(column).isNotNull())


def keep_flag_value(df: DataFrame, column: str, value: str) -> DataFrame:
    """Keep rows whose ``column`` equals ``value`` exactly (null and other text drop out); drop the flag."""
    return df.filter(F.col(column) == value).drop(column)
