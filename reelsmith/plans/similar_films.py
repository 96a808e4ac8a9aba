"""Films that are liked by the same viewers.

Where a viewer likes a few of very many films, the pairs of films that each viewer likes are counted.
The work grows with those pairs, not with the square of the number of films.

Where likes are dense, shared fans are counted in tiles. Films are dealt to blocks of bounded size, and a tile holds a count
for every pair of films from two blocks. A viewer reaches a tile as two lists of films, so someone who likes
thousands of films sends a few lists and not millions of pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelsmith.session import stored

LIKED = 4.0
# Films of a block; a tile's counts take about four times the square of it in bytes.
BLOCK_FILMS = 1500
# Likes that are counted by one task of a tile; more of them are split by viewer and summed up later.
SLICE_LIKES = 50_000_000
# A tile's count for two films costs about this fraction of the work for a pair that a viewer sends.
CELLS_PER_PAIR = 100
# Pairs of films counted by one task.
TASK_PAIRS = 2_000_000


def fans(ratings: DataFrame, liked: float = LIKED) -> DataFrame:
    """Each viewer of a film who rated it ``liked`` or higher at least once: movieId, userId."""
    return ratings.filter((F.col("rating") >= liked) & F.col("userId").isNotNull() & F.col("movieId").isNotNull()).select(
        "movieId", "userId").distinct()


def _count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Shared fans per pair of films; rows of a tile follow each other."""
    tile, counts = None, np.zeros((0, 0), dtype=np.int64)

    def pairs() -> pa.RecordBatch:
        one, two = np.nonzero(counts)
        if tile and tile[0] == tile[1]:  # every pair is there twice, and each film with itself
            one, two = one[one < two], two[one < two]
        columns = {"block_one": np.full(len(one), tile[0]), "place_one": one, "block_two": np.full(len(one), tile[1]),
                   "place_two": two, "shared": counts[one, two]}
        return pa.RecordBatch.from_pydict({k: pa.array(v, pa.int64() if k == "shared" else pa.int32()) for k, v in columns.items()})

    for batch in batches:
        keys = zip(*(batch.column(i).to_pylist() for i in range(5)), strict=True)
        lists = [(c.offsets.to_numpy(), c.values.to_numpy()) for c in (batch.column(5), batch.column(6))]
        for row, (block_one, block_two, part, films_one, films_two) in enumerate(keys):
            if tile != (block_one, block_two, part):
                if tile:
                    yield pairs()
                tile, counts = (block_one, block_two, part), np.zeros((films_one, films_two), dtype=np.int32)
            one, two = (values[offsets[row]:offsets[row + 1]] for offsets, values in lists)
            counts[one[:, None], two] += 1
    if tile:
        yield pairs()


def _sparse_counts(liked: DataFrame, per_film: DataFrame, tasks: int) -> DataFrame:
    """Shared fans per pair of films: one, two and shared.

    Each pair is counted at the film with fewer fans, so a film that everyone likes makes no large task.
    """
    film = F.struct("fans", "movieId")
    lists = liked.join(per_film, "movieId").groupBy("userId").agg(F.sort_array(F.collect_list(film))["movieId"].alias("films"))
    sent = lists.select("films", F.posexplode("films").alias("place", "one")).select(
        "one", F.slice("films", F.col("place") + 2, F.size("films")).alias("others"))
    return sent.repartition(tasks, "one").select("one", F.explode("others").alias("two")).groupBy("one", "two").agg(
        F.count(F.lit(1)).alias("shared"))


def _dense_counts(liked: DataFrame, per_film: DataFrame, blocks: int, parts: int) -> DataFrame:
    """As ``_sparse_counts``, in tiles of two blocks of films."""
    block = Window.partitionBy("block")
    films = stored(per_film.withColumn("block", F.pmod(F.xxhash64("movieId"), F.lit(blocks)).cast("int")).select(
        "*", (F.row_number().over(block.orderBy("movieId")) - 1).alias("place"),
        F.count(F.lit(1)).over(block).cast("int").alias("films")), "film-places")
    lists = liked.join(films, "movieId").groupBy("userId", "block", "films").agg(F.collect_list("place").alias("places"))
    one, two = ([F.col(c).alias(f"{c}_{side}") for c in ("block", "films", "places")] for side in ("one", "two"))
    met = lists.select("userId", *one).join(lists.select("userId", *two), "userId").filter("block_one <= block_two")
    keys = ("block_one", "block_two", "part")
    tiles = met.withColumn("part", F.pmod(F.xxhash64("userId"), F.lit(parts)).cast("int")).select(
        *keys, "films_one", "films_two", "places_one", "places_two")
    counted = tiles.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        _count_tiles, "block_one int, place_one int, block_two int, place_two int, shared long")
    if parts > 1:
        counted = counted.groupBy("block_one", "place_one", "block_two", "place_two").agg(F.sum("shared").alias("shared"))
    for side in ("one", "two"):
        named = films.select(F.col("block").alias(f"block_{side}"), F.col("place").alias(f"place_{side}"), F.col("movieId").alias(side))
        counted = counted.join(named, [f"block_{side}", f"place_{side}"])
    return counted.select("one", "two", "shared")


def shared_fans(liked: DataFrame, least: int = 1) -> DataFrame:
    """Pairs of films with the number of viewers who like both: one, two, shared, fans_one and fans_two.

    ``liked`` has distinct rows of movieId and userId. Every pair with ``least`` shared fans is there once.
    """
    liked = stored(liked, "fans")
    per_film = stored(liked.groupBy("movieId").agg(F.count(F.lit(1)).alias("fans")), "film-fans")
    likes = F.col("likes").cast("double")
    sizes = liked.groupBy("userId").agg(F.count(F.lit(1)).alias("likes")).agg(
        F.sum("likes").alias("likes"), F.sum(likes * (likes - 1) / 2).alias("pairs")).first()
    films, pairs = per_film.count(), sizes["pairs"] or 0
    if films * films / 2 > CELLS_PER_PAIR * pairs:
        counted = _sparse_counts(liked, per_film, 1 + int(pairs / TASK_PAIRS))
    else:
        counted = _dense_counts(liked, per_film, -(-films // BLOCK_FILMS) or 1, -(-(sizes["likes"] or 0) // SLICE_LIKES) or 1)
    counted = counted.filter(F.col("shared") >= least)
    for side in ("one", "two"):
        counted = counted.join(per_film.select(F.col("movieId").alias(side), F.col("fans").alias(f"fans_{side}")), side)
    return counted.select("one", "two", "shared", "fans_one", "fans_two")


def most_similar(ratings: DataFrame, films: int = 10, least_shared: int = 2) -> DataFrame:
    """The ``films`` most similar films of each film: movieId, place, similar_id, shared_fans and similarity.

    Similarity is the share of viewers liking both films among those liking either one. Films
    with fewer than ``least_shared`` common fans aren't similar. Among equals, more shared fans
    come first, then the smaller id.
    """
    pairs = stored(shared_fans(fans(ratings), least_shared).withColumn(
        "similarity", F.col("shared") / (F.col("fans_one") + F.col("fans_two") - F.col("shared"))), "similar-films")
    columns = [F.col("shared").alias("shared_fans"), "similarity"]
    both = pairs.select(F.col("one").alias("movieId"), F.col("two").alias("similar_id"), *columns).unionByName(
        pairs.select(F.col("two").alias("movieId"), F.col("one").alias("similar_id"), *columns))
    order = Window.partitionBy("movieId").orderBy(F.desc("similarity"), F.desc("shared_fans"), "similar_id")
    return both.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= films).select(
        "movieId", "place", "similar_id", "shared_fans", "similarity")
