"""Joining and reconciling the two film sources into the film table.

The deduplicated encyclopedia films (one row per id) are joined with the
kept catalogue lines on ``imdb_id``. The catalogue is not deduplicated, so a
film repeats once per matching line. Pairs whose release dates are decades
apart are dropped as mismatches; runtime, budget and revenue come from the
catalogue unless it says 0, and the encyclopedia fills in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import patterns
from reelsmith.operators import relational
from reelsmith.plans import catalogue as cat
from reelsmith.plans import film_rules as rules
from reelsmith.plans import ratings as rat
from reelsmith.plans import wiki

CATALOGUE_SIDE = (
    "line_no", "id", "imdb_id", "title", "original_title", "tagline", "belongs_to_collection",
    "budget", "revenue", "runtime", "release_date", "popularity", "vote_average", "vote_count",
    "video", "genres", "original_language", "overview", "spoken_languages",
    "production_companies", "production_countries",
)


def catalogue_side(clean_catalogue: DataFrame) -> DataFrame:
    """Kept catalogue lines that can pair with an encyclopedia film.

    Encyclopedia ids are always ``tt`` + seven digits, so other ids (null, empty,
    ``0``) are filtered before the shuffle; they could only form hot, unmatched keys.
    The prefix test reaches the Parquet scan and skips row groups.
    """
    pairable = F.col("imdb_id").startswith("tt") & patterns.full_match(F.col("imdb_id"), r"tt\d{7}")
    side = clean_catalogue.select(*CATALOGUE_SIDE).filter(pairable)
    return side.withColumnsRenamed({
        "id": "kaggle_id", "title": "title_kaggle", "release_date": "release_date_kaggle", "budget": "budget_kaggle",
    })


def joined_pairs(wiki_records: DataFrame, film_metadata: DataFrame, check: bool = True) -> DataFrame:
    """Every (deduplicated film, kept catalogue line) pair with equal ``imdb_id``."""
    films = wiki.film_columns(wiki.identified_films(wiki_records))
    lines = catalogue_side(cat.clean(film_metadata, check=check))
    return films.join(lines, "imdb_id", "inner")


JOIN_COLUMNS = (
    "imdb_id", "rec_pos", "line_no", "kaggle_id", "title_wiki", "title_kaggle", "release_date_wiki",
    "release_date_kaggle", "running_time", "runtime", "budget_wiki", "budget_kaggle", "box_office", "revenue",
)


def outlier(pairs: DataFrame) -> F.Column:
    """Encyclopedia date after 2005-01-01 and catalogue date before 1955-01-01 (strictly)."""
    return relational.conflicting(
        (F.col("release_date_wiki") > F.lit(rules.OUTLIER_WIKI_AFTER).cast("date"))
        & (F.col("release_date_kaggle") < F.lit(rules.OUTLIER_CATALOGUE_BEFORE).cast("date"))
    )


def release_date_outliers(pairs: DataFrame) -> DataFrame:
    return pairs.filter(outlier(pairs))


def joined_films(pairs: DataFrame) -> DataFrame:
    """Pairs minus the release-date outliers."""
    return pairs.filter(~outlier(pairs))


def reconciled(films: DataFrame) -> DataFrame:
    """Replace the rival amounts by one value each: the catalogue's unless it is 0."""
    return films.select(
        "*",
        relational.sentinel_fallback(F.col("runtime"), F.col("running_time")).alias("runtime_r"),
        relational.sentinel_fallback(F.col("budget_kaggle").cast("double"), F.col("budget_wiki")).alias("budget_r"),
        relational.sentinel_fallback(F.col("revenue"), F.col("box_office")).alias("revenue_r"),
    )


def shape_movies(films: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """The 31-column film table from reconciled joined films (plus ``extra`` columns)."""
    r = reconciled(films)
    return r.select(
        "imdb_id",
        "kaggle_id",
        F.col("title_kaggle").alias("title"),
        "original_title",
        "tagline",
        "belongs_to_collection",
        "wikipedia_url",
        "imdb_link",
        F.col("runtime_r").alias("runtime"),
        F.col("budget_r").alias("budget"),
        F.col("revenue_r").alias("revenue"),
        F.col("release_date_kaggle").alias("release_date"),
        "popularity",
        "vote_average",
        "vote_count",
        "genres",
        "original_language",
        "overview",
        "spoken_languages",
        "country",
        "production_companies",
        "production_countries",
        "distributor",
        "producers",
        "director",
        "starring",
        "cinematography",
        "editors",
        "writers",
        "composers",
        "based_on",
        *extra,
    )


def build_movies(wiki_records: DataFrame, film_metadata: DataFrame, check: bool = True) -> DataFrame:
    """Clean both sources, join, drop outliers, reconcile, shape the film table.

    With ``check`` the catalogue typing is validated first and the call fails on
    any violation.
    """
    return shape_movies(joined_films(joined_pairs(wiki_records, film_metadata, check=check)))


def with_rating_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every film row once, with zero-filled counts of its ratings at each value.

    The pivot is aggregated per film before the join, so the join sees one
    ratings row per film however skewed the log is.
    """
    counts = rat.pivot(ratings)
    return relational.left_join_counts(movies, counts, "kaggle_id", "movieId", counts.columns[1:], fill=0)


def _squeezed(title: F.Column) -> F.Column:
    return F.trim(F.regexp_replace(title, patterns.flags(r"\s+"), " "))


def comparable_title(title: F.Column) -> F.Column:
    """Lower case, single blanks, no outer blanks and no leading "the"."""
    return F.regexp_replace(F.lower(_squeezed(title)), r"^the ", "")


def title_difference(wiki_title: F.Column, catalogue_title: F.Column) -> F.Column:
    """Why two titles differ: missing, empty, case, blanks, article, other (null when equal).

    Checked in that order: a null side, an empty catalogue title, equal but for
    letter case, equal after trimming and collapsing blanks (and case), equal
    after also dropping a leading "The", and anything else.
    """
    return (
        F.when(wiki_title.isNull() | catalogue_title.isNull(), F.lit("missing"))
        .when(wiki_title == catalogue_title, F.lit(None).cast("string"))
        .when(catalogue_title == "", F.lit("empty"))
        .when(F.lower(wiki_title) == F.lower(catalogue_title), F.lit("case"))
        .when(F.lower(_squeezed(wiki_title)) == F.lower(_squeezed(catalogue_title)), F.lit("blanks"))
        .when(comparable_title(wiki_title) == comparable_title(catalogue_title), F.lit("article"))
        .otherwise(F.lit("other"))
    )
