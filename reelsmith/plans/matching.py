"""Pairing films that carry no common id by title and release year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import json_values as jv
from reelsmith.plans import catalogue as cat
from reelsmith.plans import wiki
from reelsmith.plans.movies import comparable_title
from reelsmith.session import cut_lineage


def _unlinked_records(wiki_records: DataFrame) -> DataFrame:
    """Single-film records without an id: a row for each catalogue year that agrees with theirs."""
    tests = dict(wiki.film_tests(F.col("fields")))
    films = wiki.add_ids(wiki.parse(wiki_records).filter(tests["no_director"] & tests["series"])).filter("imdb_id IS NULL")
    values = films.select("rec_pos", jv.field_value("fields", "title").alias("v_title"), jv.field_value("fields", "year").alias("v_year"))
    typed = values.select(
        "rec_pos", jv.string_value("v_title").alias("title"),
        F.when(jv.value_kind("v_year") == "number", F.try_variant_get("v_year", "$", "double")).alias("own_year"))
    keyed = typed.withColumn("key", comparable_title(F.col("title"))).filter("key <> '' AND own_year BETWEEN -1 AND 10000")
    near = F.sequence(F.ceil(F.col("own_year") - 1), F.floor(F.col("own_year") + 1))
    return keyed.select("rec_pos", "title", "key", F.explode(near).alias("year"))


def _unlinked_lines(wiki_records: DataFrame, film_metadata: DataFrame) -> DataFrame:
    """Distinct (id, title key, year) of kept lines whose film-database id no film record has."""
    linked = wiki.identified_films(wiki_records).select("imdb_id").filter("imdb_id IS NOT NULL").distinct()
    # Lines without an id get a value of their own, so they don't meet in one task.
    own = F.coalesce("imdb_id", F.concat(F.lit("line "), F.col("line_no").cast("string")))
    lines = cat.kept_lines(film_metadata).withColumn("imdb_id", own).join(linked, "imdb_id", "left_anti")
    dated = lines.filter(F.col("release_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    return dated.select(
        "id", comparable_title(F.col("title")).alias("key"), F.substring("release_date", 1, 4).try_cast("bigint").alias("year"),
    ).filter("key <> ''").distinct()


def unlinked_film_matches(wiki_records: DataFrame, film_metadata: DataFrame) -> DataFrame:
    """Records and catalogue films that agree with each other and with nothing else.

    Each side is first reduced to its smallest and largest member per title and year; these
    are equal exactly when there is one. So a common title never multiplies rows.
    """
    records = cut_lineage(_unlinked_records(wiki_records))
    lines = cut_lineage(_unlinked_lines(wiki_records, film_metadata))
    films_at = lines.groupBy("key", "year").agg(F.min("id").alias("low"), F.max("id").alias("high"))
    one_film = records.join(films_at, ["key", "year"]).groupBy("rec_pos").agg(
        F.min("title").alias("title"), F.min("low").alias("id"), F.max("high").alias("last")).filter("id = last")
    records_at = records.groupBy("key", "year").agg(F.min("rec_pos").alias("low"), F.max("rec_pos").alias("high"))
    one_record = lines.join(records_at, ["key", "year"]).groupBy("id").agg(
        F.min("low").alias("low"), F.max("high").alias("high")).filter("low = high")
    return one_film.join(one_record.select("id"), "id").select("rec_pos", "id", "title")
