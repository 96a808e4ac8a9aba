"""Counting, pivoting and summary statistics.

All aggregations here combine partially on the map side, so a hot key costs one
row per input partition in the shuffle, not all of its rows.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by_keys(df: DataFrame, keys: Sequence[str], counted: str, name: str = "count") -> DataFrame:
    """Non-null ``counted`` values per key combination; rows with a null key are left out."""
    present = F.lit(True)
    for key in keys:
        present = present & F.col(key).isNotNull()
    return df.filter(present).groupBy(*keys).agg(F.count(counted).alias(name))


def value_label(value: float) -> str:
    """Column-name form of a pivot value: 0.5 -> ``0_5``, 5.0 -> ``5_0``."""
    return repr(float(value)).replace(".", "_").replace("-", "minus_")


def value_counts(df: DataFrame, column: Column | str, name: str, count_name: str, keep_null: bool = False) -> DataFrame:
    """Frequency of each distinct value; nulls are dropped unless ``keep_null``."""
    value = F.col(column) if isinstance(column, str) else column
    counted = df.select(value.alias(name))
    if not keep_null:
        counted = counted.filter(F.col(name).isNotNull())
    return counted.groupBy(name).agg(F.count(F.lit(1)).alias(count_name))


def _ranks(n: int, q: float) -> tuple[int, int, float]:
    """Zero-based neighbour ranks and the position ``(n - 1) * q`` to interpolate at."""
    position = (n - 1) * q
    low = int(position)
    return low, min(low + 1, n - 1), position


def exact_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], bins: int = 1024
) -> dict[str, tuple[int, list[float | None]]]:
    """Exact linear-interpolated quantiles per column, with bounded memory everywhere.

    Each pass cuts the range that holds a wanted rank into ``bins`` and keeps the bin with
    that rank, narrowed to the values in it, until one value is left. Spark combines
    the bins before the shuffle and picks those with a wanted rank, so the driver gets at
    most one row per column and rank. Returns ``column -> (count, [value per probability])``.
    """
    doubles = df.select(*[F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias(c) for c in columns])
    first = doubles.agg(*[
        F.struct(F.count(c).alias("n"), F.min(c).alias("low"), F.max(c).alias("high")).alias(c) for c in columns]).first()
    counts = {c: first[c]["n"] for c in columns}
    wanted = {(c, rank) for c in columns if counts[c] for q in probabilities for rank in _ranks(counts[c], q)[:2]}
    ranges = {key: (first[key[0]]["low"], first[key[0]]["high"], 0) for key in wanted}
    while open_ranges := sorted({(c, *ranges[c, r]) for c, r in wanted if ranges[c, r][0] < ranges[c, r][1]}):
        for found in _narrowed(doubles, open_ranges, wanted, ranges, bins):
            column, low, high, before = open_ranges[found["part"]]
            for key in wanted:
                if key[0] == column and ranges[key] == (low, high, before) and found["start"] <= key[1] < found["start"] + found["n"]:
                    ranges[key] = (found["low"], found["high"], found["start"])
    out = {}
    for c in columns:
        values: list[float | None] = []
        for q in probabilities:
            if not counts[c]:
                values.append(None)
                continue
            low, high, position = _ranks(counts[c], q)
            a, b = ranges[c, low][0], ranges[c, high][0]
            values.append(a if position == low or a == b else (high - position) * a + (position - low) * b)
        out[c] = (counts[c], values)
    return out


def _narrowed(doubles: DataFrame, parts: list[tuple], wanted: set[tuple[str, int]], ranges: dict, bins: int) -> list:
    """For each part (column, low, high, rows before it), its bins that hold a wanted rank."""
    cells, starts, holds = [], F.lit(0), F.lit(False)
    for i, (column, low, high, before) in enumerate(parts):
        x = F.col(column)
        # Infinite values get bins of their own; the finite range between them is cut.
        least, most = max(low, -sys.float_info.max), min(high, sys.float_info.max)
        place = (x / 2 - least / 2) / (most / 2 - least / 2) * bins if least < most else F.lit(0)  # halves, as the range itself may overflow
        place = F.when(x == -math.inf, -1).when(x == math.inf, bins).otherwise(F.least(F.floor(place), F.lit(bins - 1)))
        cells.append(F.when((x >= low) & (x <= high), F.struct(
            F.lit(i).alias("part"), place.alias("bin"), x.alias("value"))))
        starts = F.when(F.col("part") == i, before).otherwise(starts)
        for rank in sorted(r for c, r in wanted if c == column and ranges[c, r] == (low, high, before)):
            holds = holds | ((F.col("part") == i) & (F.col("start") <= rank) & (rank < F.col("start") + F.col("n")))
    binned = doubles.select(F.explode(F.array_compact(F.array(*cells))).alias("cell")).groupBy("cell.part", "cell.bin").agg(
        F.count(F.lit(1)).alias("n"), F.min("cell.value").alias("low"), F.max("cell.value").alias("high"))
    earlier = F.sum("n").over(Window.partitionBy("part").orderBy("bin").rowsBetween(Window.unboundedPreceding, -1))
    return binned.withColumn("start", F.coalesce(earlier, F.lit(0)) + starts).filter(holds).collect()


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample std, min, exact linear-interpolated quartiles and max per column.

    Each pass reads only the numeric columns, so a columnar source is pruned
    to them. Moments and extremes come from one aggregation; quartiles from
    ``exact_quantiles``, whose memory does not depend on the column. The small result is built on the driver.
    """
    doubles = df.select(*[F.col(c).cast("double").alias(c) for c in columns])
    moments = doubles.agg(*[
        F.struct(F.avg(c).alias("mean"), F.stddev_samp(c).alias("std"), F.min(c).alias("min"), F.max(c).alias("max")).alias(c)
        for c in columns
    ]).first()
    quartiles = exact_quantiles(doubles, columns, [0.25, 0.5, 0.75])
    rows = []
    for c in columns:
        n, (q25, q50, q75) = quartiles[c]
        m = moments[c]
        rows.append((c, n, m["mean"], m["std"], m["min"], q25, q50, q75, m["max"]))
    return df.sparkSession.createDataFrame(rows, DESCRIBE_SCHEMA)


DESCRIBE_SCHEMA = (
    "column string, count bigint, mean double, std double, min double, q25 double, q50 double, q75 double, max double"
)


def equal_width_histogram(df: DataFrame, column: str, bins: int = 10) -> DataFrame:
    """``bins`` equal-width bins from the minimum to the maximum; empty bins included.

    Bin k covers [lo + (k-1)w, lo + kw), the last bin also holding the maximum.
    When all values are equal the range is widened by 0.5 on each side. The
    bounds come from one scalar subquery attached as a column, so no join
    with the data is needed and the bounds are computed once.
    """
    values = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    stats = values.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).select(
        F.struct(
            F.when(F.col("lo") == F.col("hi"), F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
            F.when(F.col("lo") == F.col("hi"), F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"),
        )
    )
    bounds = stats.scalar()

    width = (F.col("b.hi") - F.col("b.lo")) / bins

    def lower(k: Column) -> Column:
        return F.col("b.lo") + (k - 1) * width

    located = values.withColumn("b", bounds).withColumn(
        "guess",
        F.least(F.greatest(F.floor((F.col("x") - F.col("b.lo")) / width) + 1, F.lit(1)), F.lit(bins)).cast("int"),
    )
    exact = (
        F.when((F.col("guess") > 1) & (F.col("x") < lower(F.col("guess"))), F.col("guess") - 1)
        .when((F.col("guess") < bins) & (F.col("x") >= lower(F.col("guess") + 1)), F.col("guess") + 1)
        .otherwise(F.col("guess"))
    )
    counts = located.groupBy(exact.alias("bin")).agg(F.count(F.lit(1)).alias("values"))
    all_bins = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).withColumn("b", bounds)
    table = all_bins.filter(F.col("b").isNotNull() & F.col("b.lo").isNotNull()).join(counts, "bin", "left")
    return table.select(
        "bin",
        lower(F.col("bin")).alias("lower"),
        lower(F.col("bin") + 1).alias("upper"),
        F.coalesce(F.col("values"), F.lit(0)).cast("bigint").alias("values"),
    )


def approx_quantiles(df: DataFrame, column: str, probabilities: Sequence[float], relative_error: float) -> DataFrame:
    """Quantiles from a mergeable sketch: each value's rank is within ``relative_error`` x n.

    ``percentile_approx`` builds per-partition summaries that merge in the
    shuffle, so memory stays bounded however many rows there are.
    """
    accuracy = max(1, int(round(1.0 / relative_error)))
    probs = F.array(*[F.lit(float(p)) for p in probabilities])
    values = df.select(F.col(column).cast("double").alias("x")).filter(F.col("x").isNotNull())
    sketch = values.agg(F.percentile_approx("x", probs, accuracy).alias("v"))
    pairs = F.transform(probs, lambda p, i: F.struct(p.alias("q"), F.col("v")[i].alias("value")))
    return sketch.select(F.inline(pairs))


def joint_bins(df: DataFrame, x: Column, y: Column, x_width: float, y_width: float, count_name: str = "pairs") -> DataFrame:
    """Occupied 2-D bins ``(floor(x / x_width), floor(y / y_width))`` with their row counts."""
    binned = df.select(
        F.floor(x / F.lit(x_width)).cast("bigint").alias("x_bin"),
        F.floor(y / F.lit(y_width)).cast("bigint").alias("y_bin"),
    )
    return binned.groupBy("x_bin", "y_bin").agg(F.count(F.lit(1)).alias(count_name))
