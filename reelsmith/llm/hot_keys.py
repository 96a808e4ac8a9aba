"""Joins that stay balanced when a few keys hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key with more than one in this many of all rows is spread over several places.
SHARE = 10_000
# Keys with fewer rows than this are left alone in any case.
FEW_ROWS = 100


def frequent_keys(counts: DataFrame, keys: list[str], rows: str) -> DataFrame:
    """Keys that hold a large share of all rows, each with a number of places to spread over.

    ``counts`` has a row per key, with its number of rows in the column ``rows``. At most
    ``SHARE`` keys can be that frequent, and together they get at most twice as many
    places, so the result is small whatever the size of the tables.
    """
    total = max(counts.agg(F.sum(rows)).first()[0] or 0, SHARE * FEW_ROWS)
    return counts.filter(F.col(rows) * SHARE > total).select(
        *keys, F.ceil(F.col(rows) * SHARE / F.lit(total)).cast("int").alias("places"))


def join_spread(many: DataFrame, few: DataFrame, on: list[str], frequent: DataFrame, spread_by: str) -> DataFrame:
    """Inner join of ``many`` to ``few``, which has one row or a handful for each key.

    Rows of ``many`` with a frequent key are dealt to its places by ``spread_by``, and
    the partners in ``few`` are copied to each place. ``frequent`` comes from ``frequent_keys``,
    over some or all columns of ``on``.
    """
    keys = [c for c in frequent.columns if c != "places"]
    small = F.broadcast(frequent)
    dealt = many.join(small, keys, "left").withColumn(
        "place", F.coalesce(F.pmod(F.xxhash64(spread_by), "places").cast("int"), F.lit(0))).drop("places")
    copied = few.join(small, keys, "left").withColumn(
        "place", F.explode(F.sequence(F.lit(0), F.coalesce("places", F.lit(1)) - 1))).drop("places")
    return dealt.join(copied, [*on, "place"]).drop("place")
