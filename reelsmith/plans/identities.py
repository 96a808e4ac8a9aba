"""One identity for every film, over all records and catalogue lines that mean it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import ids
from reelsmith.operators.components import components_by_keys
from reelsmith.plans import catalogue, matching, wiki
from reelsmith.session import stored


def film_identities(wiki_records: DataFrame, film_metadata: DataFrame) -> DataFrame:
    """Per member (``r`` and a record's position, or ``c`` and a line number): the smallest member of the same film.

    Members are the same film when they share a film-database id, when they are lines with one catalogue
    id, or when a record without an id was matched to the line by title and year; also over
    any chain of such links.
    """
    tests = dict(wiki.film_tests(F.col("fields")))
    films = wiki.add_ids(wiki.parse(wiki_records).filter(tests["no_director"] & tests["series"]))
    records = films.select(F.concat(F.lit("r"), "rec_pos").alias("member"), F.concat(F.lit("film "), "imdb_id").alias("key"))
    kept = catalogue.kept_lines(film_metadata).select(F.concat(F.lit("c"), "line_no").alias("member"), "id", "imdb_id")
    line_key, film_key = F.concat(F.lit("line "), "id"), F.concat(F.lit("film "), "imdb_id")
    lines = kept.select("member", line_key.alias("key")).unionByName(
        kept.filter(F.col("imdb_id").rlike(rf"\A{ids.TITLE_ID}\z")).select("member", film_key.alias("key")))
    matched = matching.unlinked_film_matches(wiki_records, film_metadata).select(
        F.concat(F.lit("r"), "rec_pos").alias("member"), line_key.alias("key"))
    members = stored(records.unionByName(lines).unionByName(matched), "film-keys")
    groups = components_by_keys(members).withColumnRenamed("node", "member")
    return members.select("member").distinct().join(groups, "member", "left").select(
        "member", F.coalesce("component", "member").alias("film"))
