"""The five film tables, read with fixed schemas from a folder of Parquet files.

``wiki_records``   -- one raw encyclopedia record (JSON object text) per row
``film_metadata``  -- one catalogue line per row, every field still text
``film_ratings``   -- one rating event per row, the largest table
``viewer_ratings`` -- ratings by a streaming service's own viewers
``language_names`` -- a small language lookup
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from reelsmith.session import prepare_session

WIKI_RECORDS_SCHEMA = T.StructType([
    T.StructField("rec_pos", T.LongType()),
    T.StructField("body", T.StringType()),
])

# Catalogue columns in file order; all but line_no are text as exported.
CATALOGUE_TEXT_COLUMNS = (
    "adult", "belongs_to_collection", "budget", "genres", "homepage", "id", "imdb_id",
    "original_language", "original_title", "overview", "popularity", "poster_path",
    "production_companies", "production_countries", "release_date", "revenue", "runtime",
    "spoken_languages", "status", "tagline", "title", "video", "vote_average", "vote_count",
)
CATALOGUE_SCHEMA = T.StructType(
    [T.StructField("line_no", T.LongType())] + [T.StructField(c, T.StringType()) for c in CATALOGUE_TEXT_COLUMNS]
)

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

LANGUAGE_NAMES_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "wiki_records": WIKI_RECORDS_SCHEMA,
    "film_metadata": CATALOGUE_SCHEMA,
    "film_ratings": RATINGS_SCHEMA,
    "viewer_ratings": RATINGS_SCHEMA,
    "language_names": LANGUAGE_NAMES_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one film table from ``folder/<name>.parquet`` with its fixed schema."""
    prepare_session(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class FilmTables:
    """Lazily read film tables of one folder."""

    spark: SparkSession
    folder: str

    def wiki_records(self) -> DataFrame:
        return read_table(self.spark, self.folder, "wiki_records")

    def film_metadata(self) -> DataFrame:
        return read_table(self.spark, self.folder, "film_metadata")

    def film_ratings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "film_ratings")

    def viewer_ratings(self) -> DataFrame:
        return read_table(self.spark, self.folder, "viewer_ratings")

    def language_names(self) -> DataFrame:
        return read_table(self.spark, self.folder, "language_names")
