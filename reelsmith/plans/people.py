"""How the films of every credited person were rated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.plans.ratings import HIGH_RATING

ROLES = ("producers", "director", "starring", "cinematography", "editors", "writers", "composers")


def track_records(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per role and person: their films, and count, mean and high share of these films' ratings.

    Ratings shrink to one row per film before the join. A film listed on several rows, or a
    name listed twice, counts once.
    """
    roles = F.array(*[F.struct(F.lit(role).alias("role"), F.col(role).alias("names")) for role in ROLES])
    credits = movies.select("imdb_id", "kaggle_id", F.inline(roles)).select(
        "role", F.explode("names").alias("name"), "imdb_id", "kaggle_id")
    credits = credits.select("role", F.trim("name").alias("person"), "imdb_id", "kaggle_id").filter("person <> ''")
    films = credits.groupBy("role", "person").agg(F.count_distinct("imdb_id").alias("films"))
    per_film = ratings.filter(F.col("rating").isNotNull()).groupBy(F.col("movieId").alias("kaggle_id")).agg(
        F.count("rating").alias("count"), F.sum("rating").alias("sum"), F.count_if(F.col("rating") >= HIGH_RATING).alias("high"))
    rated = credits.select("role", "person", "kaggle_id").distinct().join(per_film, "kaggle_id").groupBy("role", "person").agg(
        F.sum("count").alias("ratings"), F.sum("sum").alias("sum"), F.sum("high").alias("high"))
    return films.join(rated, ["role", "person"], "left").select(
        "role", "person", "films", F.coalesce("ratings", F.lit(0)).cast("bigint").alias("ratings"),
        (F.col("sum") / F.col("ratings")).alias("mean_rating"), (F.col("high") / F.col("ratings")).alias("high_share"))
