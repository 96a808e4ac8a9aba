"""Streaming loads survive a stop, a restart and a replayed batch without loss or double counting."""

import os
from collections import Counter

from pyspark.sql import functions as F

from reelsmith.plans import ratings as rat
from reelsmith.sources.tables import read_table
from reelsmith.streaming import (
    read_distinct_ratings, read_rating_counts, read_ratings_stream, start_distinct_load, start_rating_counts, start_ratings_load,
)


def _split_input(spark, data_root, folder, parts=4):
    """Write the small ratings table as ``parts`` files, newest rows first in the last file."""
    ratings = read_table(spark, f"{data_root}/sf0.001", "film_ratings")
    bucketed = ratings.withColumn("part", F.pmod(F.xxhash64(*rat.RATING_COLUMNS), F.lit(parts)))
    for i in range(parts):
        bucketed.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{folder}/part{i}")
    return ratings


def _drop_last_commit(checkpoint):
    """Forget the last committed batch, as if the query died right after writing it."""
    commits = os.path.join(checkpoint, "commits")
    last = max((name for name in os.listdir(commits) if name.isdigit()), key=int)
    os.remove(os.path.join(commits, last))
    checksum = os.path.join(commits, f".{last}.crc")
    if os.path.exists(checksum):
        os.remove(checksum)


def test_stream_load_is_exactly_once_across_restarts(spark, data_root, tmp_path):
    source, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    ratings = _split_input(spark, data_root, source)
    pattern = source + "/part[01]/*.parquet"
    start_ratings_load(read_ratings_stream(spark, pattern, files_per_batch=1), target, checkpoint).awaitTermination()
    _drop_last_commit(checkpoint)
    everything = source + "/part*/*.parquet"
    start_ratings_load(read_ratings_stream(spark, everything, files_per_batch=1), target, checkpoint).awaitTermination()
    got = Counter(tuple(r) for r in spark.read.parquet(target).collect())
    want = Counter(tuple(r) for r in ratings.collect())
    assert got == want


def test_stream_counts_match_batch_counts_after_restart(spark, data_root, tmp_path):
    source, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    ratings = _split_input(spark, data_root, source)
    first = read_ratings_stream(spark, source + "/part[01]/*.parquet", files_per_batch=1)
    start_rating_counts(first, target, checkpoint).awaitTermination()
    _drop_last_commit(checkpoint)
    rest = read_ratings_stream(spark, source + "/part*/*.parquet", files_per_batch=1)
    start_rating_counts(rest, target, checkpoint).awaitTermination()
    got = Counter(tuple(r) for r in read_rating_counts(spark, target).collect())
    want = Counter(tuple(r) for r in rat.counts(ratings).collect())
    assert got == want


def test_repeated_deliveries_load_once_across_restarts(spark, tmp_path):
    source, target, checkpoint = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    # Made-up deliveries: copies in one batch, in later ones and long after, and further ratings that are none.
    batches = [
        [(1, 5, 3.5, 100), (1, 5, 3.5, 100), (None, 5, None, 100)],
        [(1, 5, 3.5, 100), (1, 5, 4.0, 100), (1, 5, 3.5, 101), (2, 6, 1.0, 1_600_000_000)],
        [(None, 5, None, 100), (None, 5, 2.0, 100), (3, 5, 3.5, 100)],
        [(2, 6, 1.0, 1_600_000_000), (1, 5, 3.5, 100)],
    ]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint").coalesce(1).write.parquet(f"{source}/part{i}")
    first = read_ratings_stream(spark, source + "/part[01]/*.parquet", files_per_batch=1)
    start_distinct_load(first, target, checkpoint).awaitTermination()
    _drop_last_commit(checkpoint)
    rest = read_ratings_stream(spark, source + "/part*/*.parquet", files_per_batch=1)
    start_distinct_load(rest, target, checkpoint).awaitTermination()
    got = Counter(tuple(r) for r in read_distinct_ratings(spark, target).collect())
    assert got == Counter({row for rows in batches for row in rows})
