"""Slices in source order and repeatable random samples.

Each is a top-k over an explicit ordering: every partition keeps its own best
``n`` rows and only those are merged, so nothing larger than ``n`` rows per
partition moves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def head(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest ``order``."""
    return df.orderBy(F.col(order).asc()).limit(n)


def tail(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """The ``n`` rows with the largest ``order``."""
    return df.orderBy(F.col(order).desc()).limit(n)


def all_but_last(df: DataFrame, order: str, n: int = 5) -> DataFrame:
    """Every row except the ``n`` with the largest ``order`` (which must be unique).

    The tail holds at most ``n`` rows, so broadcasting it for the anti-join is safe.
    """
    last = tail(df.select(order), order, n)
    return df.join(F.broadcast(last), order, "left_anti")


def sample_rows(df: DataFrame, n: int, seed: int, identity: Sequence[Column]) -> DataFrame:
    """Exactly ``min(n, rows)`` rows chosen without replacement, repeatable for a seed.

    Rows are ranked by a 64-bit hash of the seed and a per-row identity, so the
    choice does not depend on partitioning. ``identity`` must tell every row
    apart, repeated rows included (for a file scan, file path and row index).
    """
    draw = F.xxhash64(F.lit(seed), *identity)
    return df.withColumn("__draw", draw).orderBy("__draw", *identity).limit(n).drop("__draw")
