"""Films to recommend to each viewer, learned from all viewers' ratings by matrix factorisation.

A viewer's predicted rating of a film is the product of two vectors, so it is at most the product of their
lengths. Films are tried from the longest vector to the shortest, in blocks, and a viewer is done as soon as
no film left can beat those found. Most viewers are done after a small part of the films, and none misses one.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.session import cut_lineage, stored

LOG = logging.getLogger(__name__)
RESULT_SCHEMA = "userId bigint, rank int, movieId bigint, predicted double"
# Films whose vectors are sent to all tasks at once, and films that viewers are compared with in one step.
BLOCK_FILMS = 100_000
STEP_FILMS = 1000
# Ratings in a block of the factorisation, which a task holds in memory.
BLOCK_RATINGS = 5_000_000
# Products of vectors are rounded; by this factor they may exceed the product of the lengths.
ROUNDING = 1.0001


def _numbered(ids: DataFrame, number: str) -> DataFrame:
    """Distinct ids with whole numbers from 0, as the factorisation takes only 32-bit ids."""
    name = ids.columns[0]
    pairs = ids.distinct().rdd.zipWithIndex().map(lambda pair: (pair[0][0], pair[1]))
    return cut_lineage(ids.sparkSession.createDataFrame(pairs, f"{name} bigint, {number} int"))


def _vectors(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), dtype=np.float32).reshape(len(column), -1)


def _search(block, films: int):
    """A task's search for the best ``films`` of each viewer in a block: items and vectors by falling length, and the next length."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, vectors, following = block.value
        longest, by_item = np.linalg.norm(vectors, axis=1), np.argsort(items)
        for batch in batches:
            if not batch.num_rows:
                continue
            viewers, rated = _vectors(batch.column("features")), batch.column("rated")
            lengths = np.linalg.norm(viewers, axis=1) * ROUNDING
            best, scores = (np.array(batch.column(c).flatten()).reshape(-1, films) for c in ("best", "scores"))
            # Where the viewers' rated films stand in the block.
            owners, known = np.repeat(np.arange(len(viewers)), rated.value_lengths().to_numpy()), rated.flatten().to_numpy()
            places = by_item[np.minimum(np.searchsorted(items, known, sorter=by_item), len(items) - 1)]
            owners, places = owners[items[places] == known], places[items[places] == known]
            order = np.argsort(places)
            owners, places = owners[order], places[order]
            for begin in range(0, len(items), STEP_FILMS):
                open_ones = np.flatnonzero(lengths * longest[begin] > scores.min(axis=1))
                if not len(open_ones):
                    break
                products = viewers[open_ones] @ vectors[begin:begin + STEP_FILMS].T
                row = np.full(len(viewers), -1)
                row[open_ones] = np.arange(len(open_ones))
                some = slice(*np.searchsorted(places, [begin, begin + STEP_FILMS]))
                here = row[owners[some]] >= 0
                products[row[owners[some]][here], places[some][here] - begin] = -np.inf
                better = products.max(axis=1) > scores[open_ones].min(axis=1)
                open_ones, products = open_ones[better], products[better]
                both = np.hstack([scores[open_ones], products])
                chosen = np.argpartition(-both, films - 1, axis=1)[:, :films]
                numbers = np.hstack([best[open_ones], np.broadcast_to(items[begin:begin + STEP_FILMS], products.shape)])
                best[open_ones], scores[open_ones] = np.take_along_axis(numbers, chosen, 1), np.take_along_axis(both, chosen, 1)
            columns = {name: batch.column(name) for name in ("viewer", "features", "rated")}
            for name, values, kind in (("best", best, pa.int32()), ("scores", scores, pa.float32())):
                offsets = pa.array(np.arange(len(values) + 1) * films, pa.int32())
                columns[name] = pa.ListArray.from_arrays(offsets, pa.array(values.ravel(), kind))
            yield pa.RecordBatch.from_pydict(columns | {"open": pa.array(lengths * following > scores.min(axis=1))})

    return search


def best_unrated(viewers: DataFrame, items: DataFrame, rated: DataFrame, films: int) -> DataFrame:
    """The ``films`` unrated items with the highest products per viewer: viewer, item, predicted.

    ``viewers`` and ``items`` have an id and its features; ``rated`` has viewer and item.
    """
    spark = rated.sparkSession
    length = F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)
    ordered = items.select("id", "features").orderBy(F.desc(length)).rdd.zipWithIndex().map(lambda pair: (*pair[0], pair[1]))
    ordered = stored(spark.createDataFrame(ordered, "item int, features array<float>, place long"), "item-vectors")
    none = [F.array_repeat(F.lit(value).cast(kind), films).alias(name) for name, value, kind in (
        ("best", -1, "int"), ("scores", "-Infinity", "float"))]
    left = viewers.withColumnRenamed("id", "viewer").join(rated.groupBy("viewer").agg(F.collect_list("item").alias("rated")), "viewer")
    left, found = left.select("viewer", "features", "rated", *none), None
    for begin in range(0, ordered.count(), BLOCK_FILMS):
        rows = ordered.filter(F.col("place").between(begin, begin + BLOCK_FILMS)).orderBy("place").toArrow().combine_chunks()
        numbers, vectors = np.asarray(rows["item"]), _vectors(rows["features"].combine_chunks())
        following = float(np.linalg.norm(vectors[BLOCK_FILMS])) if len(vectors) > BLOCK_FILMS else -np.inf
        block = spark.sparkContext.broadcast((numbers[:BLOCK_FILMS], vectors[:BLOCK_FILMS], following))
        tried = stored(left.mapInArrow(_search(block, films), "viewer int, features array<float>, rated array<int>, "
                                       "best array<int>, scores array<float>, open boolean"), "viewers-tried")
        done = tried.filter("not open").select("viewer", F.inline(F.arrays_zip("best", "scores")).alias("item", "predicted"))
        found = done if found is None else found.unionByName(done)
        left = tried.filter("open").drop("open")
        if left.isEmpty():
            break
    return found.filter(F.col("predicted") > float("-inf"))  # a viewer may have rated nearly all films


def recommend(ratings: DataFrame, moment: int, films: int = 10, rank: int = 12, penalty: float = 0.1, seed: int = 7) -> DataFrame:
    """The ``films`` best unrated films per viewer, from ratings before ``moment`` (epoch seconds)."""
    known = ratings.filter(F.col("userId").isNotNull() & F.col("rating").isNotNull() & (F.col("timestamp") < moment))
    known = cut_lineage(known.groupBy("userId", "movieId").agg(F.avg("rating").alias("rating")))
    if known.isEmpty():
        return ratings.sparkSession.createDataFrame([], RESULT_SCHEMA)
    viewers, items = _numbered(known.select("userId"), "viewer"), _numbered(known.select("movieId"), "item")
    rated = cut_lineage(known.join(viewers, "userId").join(items, "movieId").select("viewer", "item", "rating"))
    blocks = max(10, -(-rated.count() // BLOCK_RATINGS))
    model = ALS(userCol="viewer", itemCol="item", ratingCol="rating", rank=rank, regParam=penalty, seed=seed,
                numUserBlocks=blocks, numItemBlocks=blocks).fit(rated)
    fresh = best_unrated(model.userFactors, model.itemFactors, rated, films)
    best = Window.partitionBy("viewer").orderBy(F.desc("predicted"), "item")
    top = fresh.withColumn("rank", F.row_number().over(best))
    return top.join(viewers, "viewer").join(items, "item").select("userId", "rank", "movieId", F.col("predicted").cast("double").alias("predicted"))


def later_ratings(recommended: DataFrame, ratings: DataFrame, moment: int) -> DataFrame:
    """One row: how many recommended pairs were rated from ``moment`` on, their mean, and the mean of all later ratings."""
    later = ratings.filter(F.col("userId").isNotNull() & F.col("rating").isNotNull() & (F.col("timestamp") >= moment))
    pairs = recommended.select("userId", "movieId", F.lit(True).alias("recommended"))
    taken = F.when(F.col("recommended"), F.col("rating"))
    return later.join(pairs, ["userId", "movieId"], "left").agg(
        F.count(taken).alias("pairs"), F.avg(taken).alias("mean_recommended"), F.avg("rating").alias("mean_all"))


def report(recommended: DataFrame, ratings: DataFrame, moment: int) -> None:
    """Log how the recommended films were rated later."""
    row = later_ratings(recommended, ratings, moment).first()
    LOG.info("%d recommended films rated later: mean %s, all later ratings %s", row["pairs"], row["mean_recommended"], row["mean_all"])
