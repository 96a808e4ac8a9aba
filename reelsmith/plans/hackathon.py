"""Data for a popularity-prediction hackathon.

Teams see what was known of each film at a closing moment and the earlier ratings, and predict how many
viewers a film draws afterwards. For some films that number is hidden and kept for judging.
"""

from __future__ import annotations

import secrets
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Release:
    """Folders of a release. Only those under ``teams`` are handed out."""

    folder: str

    @property
    def films(self) -> str:
        return f"{self.folder}/teams/films"

    @property
    def ratings(self) -> str:
        return f"{self.folder}/teams/ratings"

    @property
    def answers(self) -> str:
        return f"{self.folder}/judges/answers"


def film_viewers(movies: DataFrame, ratings: DataFrame, moment: int) -> DataFrame:
    """Per film: viewers and mean rating before ``moment`` (epoch seconds), viewers from then on, and whether that is hidden.

    A film has the ratings of all its catalogue ids. Ratings without a viewer or value don't
    count, and repeated rows count once.
    """
    ids = movies.select("imdb_id", F.col("kaggle_id").alias("movieId")).distinct()
    early = F.col("timestamp") < moment
    # Dealt out by film and viewer once, which serves the removal of repeats and the sums.
    rows = ratings.filter("userId IS NOT NULL AND rating IS NOT NULL").select("userId", "movieId", "rating", "timestamp")
    viewed = rows.repartition("movieId", "userId").dropDuplicates().groupBy("movieId", "userId").agg(
        F.count_if(early).alias("n"), F.sum(F.when(early, F.col("rating"))).alias("total"), F.count_if(~early).alias("later"))
    per_viewer = ids.join(viewed, "movieId").groupBy("imdb_id", "userId").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total"), F.sum("later").alias("later"))
    per_film = per_viewer.groupBy("imdb_id").agg(
        F.count_if(F.col("n") > 0).alias("known_viewers"), (F.sum("total") / F.nullif(F.sum("n"), F.lit(0))).alias("known_mean"),
        F.count_if(F.col("later") > 0).alias("later_viewers"))
    return ids.select("imdb_id").distinct().join(per_film, "imdb_id", "left").fillna(0, ["known_viewers", "later_viewers"]).withColumn(
        "hidden", F.col("imdb_id").rlike("[05]$"))


def with_pseudonyms(ratings: DataFrame) -> DataFrame:
    """Put a pseudonym in place of each userId; a null stays null.

    It is a hash under a random key, so trying out ids leads nowhere. The key is made anew on each call and
    is not saved, but Spark's event log shows it within the query plan: keep that log from the teams.
    """
    key = secrets.token_hex(32)
    return ratings.withColumn("userId", F.sha2(F.concat(F.lit(key), F.col("userId").cast("string")), 256))


def write_release(movies: DataFrame, ratings: DataFrame, moment: int, folder: str) -> Release:
    """Write the teams' films and ratings and, apart from both, the hidden answers into the new ``folder``."""
    release = Release(folder.rstrip("/"))
    films = film_viewers(movies, ratings, moment)
    films.write.parquet(f"{release.folder}/judges/films")
    films = films.sparkSession.read.schema(films.schema).parquet(f"{release.folder}/judges/films")
    films.withColumn("later_viewers", F.when(~F.col("hidden"), F.col("later_viewers"))).write.parquet(release.films)
    films.filter("hidden").select("imdb_id", "later_viewers").write.parquet(release.answers)
    known = ratings.filter(F.col("timestamp") < moment).select("userId", "movieId", "rating", "timestamp")
    with_pseudonyms(known).write.parquet(release.ratings)
    return release


def read_release(spark: SparkSession, release: Release) -> DataFrame:
    """The teams' films with the hidden answers filled in, as judges see them."""
    answers = spark.read.parquet(release.answers).withColumnRenamed("later_viewers", "answer")
    return spark.read.parquet(release.films).join(answers, "imdb_id", "left").select(
        "imdb_id", "known_viewers", "known_mean", F.coalesce("answer", "later_viewers").alias("later_viewers"), "hidden")
