"""Cleaning plan for the catalogue export, whose every field arrives as text.

Lines not marked ``adult == 'False'`` are set aside. The kept lines are
validated, then typed: ``budget`` and ``id`` become whole numbers, ``popularity``
a number and ``release_date`` a date, all strictly; other numeric columns are
converted leniently (bad text -> null). Validation runs before typing and
fails the job with the offending values listed, so a bad value can never be
skipped by column pruning or a pushed-down filter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import numbers

KEPT_FLAG = "False"
TEXT_COPIED = (
    "imdb_id", "title", "original_title", "tagline", "belongs_to_collection",
)
TEXT_COPIED_TAIL = (
    "genres", "original_language", "overview", "spoken_languages", "production_companies",
    "production_countries", "homepage", "poster_path", "status",
)
LENIENT_DOUBLES = ("budget", "revenue", "runtime", "popularity", "vote_average")


class CatalogueTypingError(ValueError):
    """Raised when kept catalogue lines hold values the strict typing cannot convert."""


def kept_lines(catalogue: DataFrame) -> DataFrame:
    """Lines whose adult flag is exactly ``False`` (case-sensitive, untrimmed)."""
    return catalogue.filter(F.col("adult") == KEPT_FLAG)


def rejected_lines(catalogue: DataFrame) -> DataFrame:
    """Lines the adult filter drops (null, ``True``, other text, broken lines)."""
    return catalogue.filter(~F.col("adult").eqNullSafe(KEPT_FLAG)).select("line_no", "adult", "id", "imdb_id")


def is_whole(text: Column) -> Column:
    """Decimal text without a fraction, such as 12 or 12.0."""
    return numbers.is_decimal(text) & ~text.rlike(r"\.[0-9]*[1-9]")


def strict_checks(whole_ids: bool = False) -> list[tuple[str, Column]]:
    """(column, passes) for every strictly typed column; ``whole_ids`` also refuses ids with a fraction."""
    def optional(name: str, test: Column) -> Column:
        return F.col(name).isNull() | test

    return [
        ("budget", numbers.is_signed_digits(F.col("budget"))),
        ("id", optional("id", (is_whole if whole_ids else numbers.is_decimal)(F.col("id")))),
        ("popularity", optional("popularity", numbers.is_scientific(F.col("popularity")))),
        ("release_date", optional("release_date", numbers.is_iso_date(F.col("release_date")))),
    ]


def cast_violations(catalogue: DataFrame, whole_ids: bool = False) -> DataFrame:
    """One row per kept line and column whose value the strict typing cannot convert."""
    checks = F.array(
        *[F.struct(F.lit(name).alias("column"), F.col(name).alias("value"), ok.alias("ok")) for name, ok in strict_checks(whole_ids)]
    )
    cells = kept_lines(catalogue).select("line_no", F.inline(checks))
    return cells.filter(~F.col("ok")).select("line_no", "column", "value")


def validate(catalogue: DataFrame) -> None:
    """Fail with the first violations listed when any kept value cannot be typed."""
    violations = cast_violations(catalogue, whole_ids=True)
    if not violations.isEmpty():
        sample = [tuple(row) for row in violations.limit(10).collect()]
        raise CatalogueTypingError(f"catalogue values cannot be typed (line_no, column, value): {sample}")


def film_ids(catalogue: DataFrame) -> DataFrame:
    """``id`` (whole number) and ``imdb_id`` of every kept line, whatever its other fields hold.

    An id that is not a whole number (12.0 is one) gives null.
    """
    whole = F.when(is_whole(F.col("id")), F.col("id").try_cast("decimal(38,10)").try_cast("bigint"))
    return kept_lines(catalogue).select(whole.alias("id"), "imdb_id")


def typed(kept: DataFrame) -> DataFrame:
    """Typed columns of kept lines (strict casts; run ``validate`` first)."""
    return kept.select(
        "line_no",
        numbers.decimal_to_whole(F.col("id")).alias("id"),
        *TEXT_COPIED,
        F.col("budget").cast("bigint").alias("budget"),
        numbers.lenient_double(F.col("revenue")).alias("revenue"),
        numbers.lenient_double(F.col("runtime")).alias("runtime"),
        F.to_date("release_date", "yyyy-MM-dd").alias("release_date"),
        F.col("popularity").cast("double").alias("popularity"),
        numbers.lenient_double(F.col("vote_average")).alias("vote_average"),
        numbers.lenient_whole(F.col("vote_count")).alias("vote_count"),
        numbers.flag(F.col("video")).alias("video"),
        *TEXT_COPIED_TAIL,
    )


def clean(catalogue: DataFrame, check: bool = True) -> DataFrame:
    """Kept, validated and typed catalogue lines; repeated lines are all kept."""
    if check:
        validate(catalogue)
    return typed(kept_lines(catalogue))


def lenient_numbers(catalogue: DataFrame) -> DataFrame:
    """Every line's numeric columns read leniently: anything but a plain number is null."""
    return catalogue.select(
        "line_no",
        *[numbers.lenient_double(F.col(c)).alias(c) for c in LENIENT_DOUBLES],
        numbers.lenient_whole(F.col("vote_count")).alias("vote_count"),
    )


def duplicate_imdb_ids(clean_lines: DataFrame) -> DataFrame:
    """Ids held by two or more kept lines, with line and distinct catalogue id counts."""
    grouped = clean_lines.filter(F.col("imdb_id").isNotNull()).groupBy("imdb_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("id").alias("ids")
    )
    return grouped.filter(F.col("lines") >= 2)
