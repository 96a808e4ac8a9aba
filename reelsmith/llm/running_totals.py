"""Running totals over a whole table, without bringing its rows together in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.session import stored


def with_running_totals(rows: DataFrame, order: list[str], totals: dict[str, str]) -> DataFrame:
    """Add, for each column in ``totals``, the sum over all earlier rows and the grand total.

    ``totals`` names the new column for each summed one; the grand total's name adds
    ``_all``. Rows are dealt into ordered ranges; sums within a range are added to the
    totals of the ranges before it, so only one row per range is ever brought together.
    Summed columns must not be null.
    """
    ranged = stored(rows.repartitionByRange(*order).withColumn("range", F.spark_partition_id()), "ranges")
    parts = ranged.groupBy("range").agg(*[F.sum(c).alias(c) for c in totals])
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(
        "range",
        *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{new}_before") for c, new in totals.items()],
        *[F.sum(c).over(Window.partitionBy(F.lit(0))).alias(f"{new}_all") for c, new in totals.items()])
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = ranged.select("*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(new) for c, new in totals.items()])
    # One row per range, so its size is bound by the number of partitions.
    joined = summed.join(F.broadcast(offsets), "range")
    return joined.withColumns({new: F.col(new) + F.col(f"{new}_before") for new in totals.values()}).drop(
        "range", *[f"{new}_before" for new in totals.values()])
