"""Sinks for the loaded tables: append to a Parquet path, a catalog table or a JDBC table.

Every write counts its rows with an ``Observation`` while the data streams
through the writer, so the audit needs no second pass over the data.

Appends go through Spark's commit protocol: for file and catalog targets a job's
files become visible together, and a failed task is retried without leaving
partial output. JDBC targets commit each partition separately, so a retried
partition may repeat rows there.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Target:
    """Where a table is appended.

    ``location`` is a path (it contains ``/`` or ``:``) or a catalog table name;
    ``format`` applies to both. For JDBC use ``jdbc_url`` and ``jdbc_table``.
    """

    location: str | None = None
    format: str = "parquet"
    jdbc_url: str | None = None
    jdbc_table: str | None = None
    jdbc_properties: Mapping[str, str] | None = None

    @property
    def is_path(self) -> bool:
        return self.location is not None and ("/" in self.location or ":" in self.location)

    @property
    def label(self) -> str:
        return self.jdbc_table or self.location or "?"


def as_target(target: Target | str) -> Target:
    return target if isinstance(target, Target) else Target(location=target)


def lists_as_json(df: DataFrame) -> DataFrame:
    """Replace array and map columns by their JSON text, for targets without list types."""
    columns = [
        F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(f.name)
        for f in df.schema.fields
    ]
    return df.select(*columns)


SAVE_MODES = ("append", "error", "errorifexists", "ignore")


def write_append(
    df: DataFrame, target: Target | str, mode: str = "append", max_rows_per_file: int | None = None,
    batch_size: int | None = None,
) -> None:
    """Write ``df`` to the target, creating it when absent.

    ``mode`` is append (the default), error/errorifexists (fail when the target
    exists) or ignore (skip when it exists). Overwriting is not offered: it
    would delete existing data; write to a new target instead.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"save mode {mode!r} is not one of {SAVE_MODES}")
    target = as_target(target)
    if target.jdbc_url:
        properties = dict(target.jdbc_properties or {})
        if batch_size:
            properties["batchsize"] = str(batch_size)
        lists_as_json(df).write.mode(mode).jdbc(target.jdbc_url, target.jdbc_table, properties=properties)
        return
    writer = df.write.mode(mode).format(target.format)
    if max_rows_per_file:
        writer = writer.option("maxRecordsPerFile", max_rows_per_file)
    if target.is_path:
        writer.save(target.location)
    else:
        writer.saveAsTable(target.location)


def append_counted(
    df: DataFrame, target: Target | str, counted: Mapping[str, Column], mode: str = "append",
    max_rows_per_file: int | None = None, batch_size: int | None = None,
) -> dict[str, int]:
    """Append and return the observed counts (``name -> aggregate``) of the rows written."""
    observation = Observation(f"load_{uuid.uuid4().hex}")
    observed = df.observe(observation, *[expr.alias(name) for name, expr in counted.items()])
    write_append(observed, target, mode=mode, max_rows_per_file=max_rows_per_file, batch_size=batch_size)
    return {name: int(value) for name, value in observation.get.items()}


def append_table(df: DataFrame, target: Target | str, mode: str = "append") -> int:
    """Append ``df`` to the target (created when absent) and return the rows written."""
    return append_counted(df, target, {"rows": F.count(F.lit(1))}, mode=mode)["rows"]


def bulk_load(df: DataFrame, target: Target | str, batch_size: int = 1_000_000, mode: str = "append") -> int:
    """Copy rows unchanged into the target in batches of at most ``batch_size`` rows.

    Partitions load in parallel; within each, files (or JDBC insert batches)
    hold at most ``batch_size`` rows. Returns the rows written.
    """
    return append_counted(
        df, target, {"rows": F.count(F.lit(1))}, mode=mode, max_rows_per_file=batch_size, batch_size=batch_size
    )["rows"]


def read_target(spark: SparkSession, target: Target | str) -> DataFrame:
    """Read a target back."""
    target = as_target(target)
    if target.jdbc_url:
        return spark.read.jdbc(target.jdbc_url, target.jdbc_table, properties=dict(target.jdbc_properties or {}))
    if target.is_path:
        return spark.read.format(target.format).load(target.location)
    return spark.table(target.location)


AUDIT_SCHEMA = T.StructType([T.StructField("target", T.StringType()), T.StructField("rows", T.LongType())])


def audit_table(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """A small ``(target, rows)`` table from counts observed during loads."""
    return spark.createDataFrame([(name, int(rows)) for name, rows in counts.items()], AUDIT_SCHEMA)
