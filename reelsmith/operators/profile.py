"""Data-quality profiles: null counts, value kinds, constant columns, mismatches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import json_values as jv


def null_profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per column: ``column``, ``nulls`` and ``filled`` (empty text counts as filled).

    A single pass computes every count; the wide result is unpivoted afterwards.
    """
    columns = list(columns or df.columns)
    total = F.count(F.lit(1))
    wide = df.agg(
        *[F.struct(F.lit(c).alias("column"), (total - F.count(F.col(c))).alias("nulls"), F.count(F.col(c)).alias("filled")).alias(f"c{i}")
          for i, c in enumerate(columns)]
    )
    return wide.select(F.inline(F.array(*[F.col(f"c{i}") for i in range(len(columns))])))


def key_profile(records: DataFrame, fields: str = "fields") -> DataFrame:
    """Each exact key with the kind of value it holds and the number of records."""
    cells = records.select(F.explode(fields).alias("key", "value"))
    return cells.groupBy("key", jv.value_kind("value").alias("value_kind")).agg(
        F.count(F.lit(1)).alias("records")
    )


def constant_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Columns whose rows all hold one value, null counting as a value.

    A column qualifies when every row is null, or none is null and min equals
    max. One aggregation pass; only the qualifying names come out. An empty
    input gives no rows.
    """
    total = F.count(F.lit(1))
    checks = []
    for c in columns:
        filled = F.count(F.col(c))
        single = (filled == 0) | ((filled == total) & (F.min(F.col(c)) == F.max(F.col(c))))
        checks.append(F.struct(F.lit(c).alias("column"), ((total > 0) & single).alias("constant")).alias(f"c{len(checks)}"))
    wide = df.agg(*checks)
    flags = wide.select(F.inline(F.array(*[F.col(f"c{i}") for i in range(len(checks))])))
    return flags.filter("constant").select("column")


def mismatches(a: Column, b: Column) -> Column:
    """True when the two values differ or either (or both) is null."""
    return F.coalesce(a != b, F.lit(True))


def blank(value: Column) -> Column:
    """True for null or empty text; blanks-only text is not empty."""
    return value.isNull() | (value == "")


def outside_domain(value: Column, allowed: Sequence[str]) -> Column:
    """True for null or a value outside ``allowed`` (exact comparison)."""
    return value.isNull() | ~value.isin(list(allowed))


def pattern_flags(df: DataFrame, text: str, tests: Mapping[str, Column]) -> DataFrame:
    """Add one boolean column per named test of the text column."""
    return df.withColumns({name: F.coalesce(test, F.lit(False)) for name, test in tests.items()})


def filled_counts(df: DataFrame, columns: Sequence[str] | None = None) -> dict[str, tuple[int, int]]:
    """``column -> (rows, non-null values)`` from one aggregation; only the counts reach the driver."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("__rows"), *[F.count(F.col(c)).alias(f"c{i}") for i, c in enumerate(columns)]).first()
    return {c: (row["__rows"], row[f"c{i}"]) for i, c in enumerate(columns)}


def prune_sparse_columns(
    df: DataFrame, null_share: float = 0.9, keep: Sequence[str] = (), columns: Sequence[str] | None = None
) -> DataFrame:
    """Drop columns whose nulls reach ``null_share`` of the rows (exactly that share drops).

    Columns in ``keep`` are never dropped, for columns later steps require.
    """
    counts = filled_counts(df, columns)
    dropped = [c for c, (rows, filled) in counts.items() if c not in keep and not (rows - filled) < null_share * rows]
    return df.drop(*dropped)


def row_counts(df: DataFrame, column: str) -> DataFrame:
    """Row count and non-null count of ``column``, for checks around a cleaning step."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.count(F.col(column)).alias("filled"))
