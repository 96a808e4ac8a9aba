"""Tables brought up to date as a whole, and what an update changes.

A table is a folder of immutable versions with a small list of those published. A new version
is listed only once it is fully written, so a failed run leaves the current one as it is. Only
one job may update a table at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelsmith.session import cut_lineage


def _write_version(df: DataFrame, table: str) -> str:
    name = uuid.uuid4().hex
    df.write.parquet(f"{table}/versions/{name}")
    return name


def _publish(spark: SparkSession, table: str, name: str, number: int) -> None:
    spark.createDataFrame([(number, name)], "number bigint, name string").coalesce(1).write.mode("append").parquet(f"{table}/published")


def _latest(spark: SparkSession, table: str):
    return spark.read.parquet(f"{table}/published").orderBy(F.desc("number")).first()


def create_table(df: DataFrame, table: str) -> None:
    """Write the first version of a table into a new folder."""
    _publish(df.sparkSession, table, _write_version(df, table), 1)


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The latest published version."""
    return spark.read.parquet(f"{table}/versions/{_latest(spark, table)['name']}")


def row_changes(before: DataFrame, after: DataFrame, key: str) -> DataFrame:
    """Keys whose rows differ: ``change`` (added, removed, changed) and the rows in each state.

    Whole rows are compared with how often each occurs; nulls equal each other. Only digests
    of rows are shuffled.
    """
    digest = F.sha2(F.to_json(F.struct(*[F.col(name) for name in sorted(after.columns)])), 256).alias("digest")
    states = before.select(key, digest, F.lit(1).alias("old"), F.lit(0).alias("new")).unionAll(
        after.select(key, digest, F.lit(0).alias("old"), F.lit(1).alias("new")))
    rows = states.groupBy(key, "digest").agg(F.sum("old").alias("old"), F.sum("new").alias("new"))
    keys = rows.groupBy(key).agg(
        F.sum("old").alias("rows_before"), F.sum("new").alias("rows_after"), F.bool_or(F.col("old") != F.col("new")).alias("differs"))
    change = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return keys.filter("differs").select(key, change.alias("change"), "rows_before", "rows_after")


def sync_table(df: DataFrame, table: str, key: str) -> DataFrame:
    """Bring a table to exactly the rows of ``df`` and return the changes; without any, nothing is published."""
    spark = df.sparkSession
    latest, before = _latest(spark, table), read_current(spark, table)
    name = _write_version(df, table)
    changes = cut_lineage(row_changes(before, spark.read.parquet(f"{table}/versions/{name}"), key))
    if not changes.isEmpty():
        _publish(spark, table, name, latest["number"] + 1)
    return changes
