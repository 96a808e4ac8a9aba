"""Streaming loads of the ratings log.

* ``start_ratings_load`` appends every arriving rating to a Parquet table,
  exactly once: the file sink records each committed batch in its own log, and
  the checkpoint tells a restarted query where to resume.
* ``start_rating_counts`` keeps per-film, per-value counts current. The counts
  live in the query's state store (no watermark: late ratings count like any
  other). Each micro-batch writes the groups it changed, as their new totals,
  to a fresh folder named by batch number and attempt. A batch replayed after a
  restart writes the same totals again under a new attempt, so nothing is
  overwritten or deleted and nothing is counted twice: ``read_rating_counts``
  takes, per group, the total from its latest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelsmith.plans import ratings as rat
from reelsmith.session import prepare_session
from reelsmith.sources.tables import RATINGS_SCHEMA


def read_ratings_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """Ratings Parquet files under ``source`` (a folder or glob) as a stream."""
    prepare_session(spark)
    reader = spark.readStream.schema(RATINGS_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer


def start_ratings_load(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append each arriving rating, columns unchanged, to the Parquet table at ``target``."""
    writer = stream.select(*rat.RATING_COLUMNS).writeStream.format("parquet").outputMode("append")
    writer = writer.option("checkpointLocation", checkpoint).option("path", target)
    return _trigger(writer, available_now).start()


def _write_changed_groups(target: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        attempt = uuid.uuid4().hex
        batch.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/batch_id={batch_id}/attempt={attempt}")

    return write


def start_rating_counts(
    stream: DataFrame, target: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Maintain ``(movieId, rating, count)`` as ratings arrive; see the module docstring."""
    counts = rat.counts(stream)
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    writer = writer.foreachBatch(_write_changed_groups(target))
    return _trigger(writer, available_now).start()


def read_rating_counts(spark: SparkSession, target: str) -> DataFrame:
    """The current counts: for each group, the total written by its latest batch.

    Attempts of one batch carry the same totals, so any attempt holding the
    group gives the right value.
    """
    changes = spark.read.parquet(target)
    order = F.struct(F.col("batch_id").cast("bigint"), F.col("attempt").cast("string"))
    latest = changes.groupBy("movieId", "rating").agg(F.max_by("count", order).alias("count"))
    return latest.select("movieId", "rating", F.col("count").cast("bigint").alias("count"))
