"""Catalogue titles that no encyclopedia record has, with the titles they may stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import json_values as jv
from reelsmith.operators.similar_texts import pairs_within_edits
from reelsmith.plans import wiki
from reelsmith.plans.movies import comparable_title
from reelsmith.session import stored


def misspelt_titles(wiki_records: DataFrame, lines: DataFrame, edits: int = 2) -> DataFrame:
    """Per misspelt title and likely right one: the edits between them and the lines concerned.

    ``lines`` are catalogue lines. A title is misspelt when no record has it. It may stand for the
    title of a record whose year is at most one away, if at most ``edits`` characters were inserted,
    deleted or replaced. Titles are compared without case, outer blanks and a leading "the".
    """
    values = wiki.parse(wiki_records).select(
        jv.field_value("fields", "title").alias("v_title"), jv.field_value("fields", "year").alias("v_year"))
    records = stored(values.select(
        comparable_title(jv.string_value("v_title")).alias("text"),
        F.when(jv.value_kind("v_year") == "number", F.try_variant_get("v_year", "$", "double")).alias("year"),
    ).filter("text <> ''").distinct(), "record-titles")
    dated = lines.filter(F.col("release_date").rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"))
    titles = dated.select(
        comparable_title(F.col("title")).alias("text"), F.substring("release_date", 1, 4).try_cast("bigint").alias("year"),
    ).filter("text <> ''").groupBy("text", "year").agg(F.count(F.lit(1)).alias("lines"))
    unknown = stored(titles.join(records.select("text").distinct(), "text", "left_anti"), "unknown-titles")
    near = records.filter("year BETWEEN -1 AND 10000").select(
        "text", F.explode(F.sequence(F.ceil(F.col("year") - 1), F.floor(F.col("year") + 1))).alias("year"))
    pairs = pairs_within_edits(unknown, near, ["year"], edits).join(unknown, ["text", "year"])
    return pairs.groupBy(F.col("text").alias("misspelt"), F.col("other").alias("title"), "edits").agg(F.sum("lines").alias("lines"))
