"""Load streamed ratings into a table that holds each delivered row once.

The table itself remembers what was delivered, so no state grows in memory, and a copy is
found however late it comes. The table is laid out by month of rating. Copies are from
the same month, so a batch is compared only with the months it touches. A batch that is
repeated after a stop finds what its first attempt wrote and adds just the rest.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsmith.plans.ratings import RATING_COLUMNS

TABLE_SCHEMA = "userId bigint, movieId bigint, rating double, timestamp bigint, month int"


def _table(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMA).parquet(target)


def add_new_ratings(batch: DataFrame, target: str) -> None:
    """Append the rows of ``batch`` that the table at ``target`` doesn't hold yet, each once."""
    month = F.date_format(F.timestamp_seconds("timestamp"), "yyyyMM").cast("int")
    rows = batch.select(*RATING_COLUMNS, month.alias("month")).dropDuplicates()
    months = [r["month"] for r in rows.select("month").distinct().collect()]  # one number per month
    held = _table(batch.sparkSession, target).filter(F.col("month").isin(months)).alias("held")
    same = reduce(Column.__and__, [F.col(f"new.{c}").eqNullSafe(F.col(f"held.{c}")) for c in (*RATING_COLUMNS, "month")])
    new = rows.alias("new").join(held, same, "left_anti")
    new.hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(target)


def start_distinct_load(stream: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the table at ``target`` free of repeated deliveries while ratings arrive.

    Rows are copies when all four columns are equal, a null equal to a null. Only one query may
    write to the table at a time.
    """
    spark = stream.sparkSession
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("append").partitionBy("month").parquet(target)  # so that it can be read
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: add_new_ratings(batch, target))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_distinct_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The ratings loaded so far."""
    return _table(spark, target).select(*RATING_COLUMNS)
