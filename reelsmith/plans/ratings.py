"""Plans over the ratings log: typed times, counts per film and value, pivots, profiles.

The ratings log is by far the largest input and its film ids are heavily
skewed (one film can hold a tenth of all rows). Every aggregation here combines
partially before its shuffle, and joins against the catalogue first shrink the
ratings side to one row per film.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import numbers
from reelsmith.operators import aggregate
from reelsmith.plans import film_rules as rules
from reelsmith.session import cut_lineage

RATING_COLUMNS = ("userId", "movieId", "rating", "timestamp")


def typed(ratings: DataFrame) -> DataFrame:
    """Every rating with its epoch-seconds time as a zone-less UTC timestamp."""
    return ratings.select(
        "userId", "movieId", "rating", numbers.epoch_seconds_to_timestamp(F.col("timestamp")).alias("timestamp")
    )


def counts(ratings: DataFrame) -> DataFrame:
    """Rows with a non-null user per (film, rating value); null films or values left out."""
    return aggregate.count_by_keys(ratings, ["movieId", "rating"], "userId", "count")


def pivot(ratings: DataFrame) -> DataFrame:
    """One row per rated film; ``rating_X_Y`` counts its ratings at value X.Y.

    A cell is null when the film has no rating at that value. There is a column for every
    standard half step and for any other value that occurs. The log is scanned once:
    its small count table is materialised, and names the columns as well as filling them.
    """
    per_value = cut_lineage(counts(ratings))
    found = {row["rating"] for row in per_value.select("rating").distinct().collect()}  # a column each
    values = sorted(set(rules.RATING_VALUES) | found)
    return per_value.groupBy("movieId").agg(*[
        F.sum(F.when(F.col("rating") == value, F.col("count"))).alias(rules.RATING_PREFIX + aggregate.value_label(value))
        for value in values])


def film_ids_rated(ratings: DataFrame) -> DataFrame:
    """Distinct rated film ids (combined map-side, so a hot film costs nothing extra)."""
    return ratings.select("movieId").filter(F.col("movieId").isNotNull()).distinct()


def unrated_films(clean_catalogue: DataFrame, ratings: DataFrame) -> DataFrame:
    """Catalogue ids that no rating names, with the smallest imdb_id among their lines."""
    films = clean_catalogue.filter(F.col("id").isNotNull()).groupBy(F.col("id").alias("kaggle_id")).agg(
        F.min("imdb_id").alias("imdb_id")
    )
    rated = film_ids_rated(ratings)
    return films.join(rated, films["kaggle_id"] == rated["movieId"], "left_anti")


def ratings_without_film(ratings: DataFrame, clean_catalogue: DataFrame) -> DataFrame:
    """Rated film ids matching no kept catalogue id, with their number of rows.

    An anti join would be moved below the counting, and join every rating instead of every film.
    """
    per_film = ratings.groupBy("movieId").agg(F.count(F.lit(1)).alias("rows"))
    catalogue_ids = clean_catalogue.select(F.col("id").alias("catalogue_id")).filter(F.col("catalogue_id").isNotNull()).distinct()
    matched = per_film.join(catalogue_ids, per_film["movieId"] == catalogue_ids["catalogue_id"], "left")
    return matched.filter(F.col("catalogue_id").isNull()).select("movieId", "rows")


def repeated_rows(ratings: DataFrame) -> DataFrame:
    """Rows delivered more than once (all four columns equal, null equal to null)."""
    groups = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    return groups.filter(F.col("copies") >= 2)


def describe(ratings: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the non-null rating values."""
    return aggregate.describe_numeric(ratings, ["rating"]).drop("column")


def histogram(ratings: DataFrame, bins: int = 10) -> DataFrame:
    return aggregate.equal_width_histogram(ratings, "rating", bins)


def value_counts(ratings: DataFrame) -> DataFrame:
    return aggregate.value_counts(ratings, "rating", "rating", "rows")


QUANTILE_PROBABILITIES = (0.01, 0.05, 0.1, 0.25, 0.5, 0.75, 0.9, 0.95, 0.99)


def approx_quantiles(ratings: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Sketch-based quantiles; each value's rank is within ``relative_error`` x n of q x n."""
    return aggregate.approx_quantiles(ratings, "rating", QUANTILE_PROBABILITIES, relative_error)


HIGH_RATING = 4.0


def film_popularity(ratings: DataFrame) -> DataFrame:
    """Per rated film: ratings, distinct raters, mean rating, share of high ratings, last rating time.

    The distinct-rater count groups by (film, user) first, so a film holding a
    large share of the log is spread over many tasks rather than one.
    """
    rated = ratings.filter(F.col("movieId").isNotNull())
    return rated.groupBy("movieId").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("userId").alias("raters"),
        F.avg("rating").alias("mean_rating"),
        F.try_divide(F.count_if(F.col("rating") >= HIGH_RATING), F.count("rating")).alias("high_share"),
        numbers.epoch_seconds_to_timestamp(F.max("timestamp")).alias("last_rated"),
    )
