"""Find what the cleaning rules don't know yet: other names of fields, and texts that no pattern reads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import json_values as jv
from reelsmith.operators import records as rec
from reelsmith.plans import wiki
from reelsmith.session import stored


def alias_candidates(wiki_records: DataFrame) -> DataFrame:
    """Pairs of fields that share texts but are never both filled in one record.

    ``shared`` counts the distinct texts both have, ``share`` relates them to the field with fewer. A text is
    a string value or a string directly inside a list.
    """
    records = wiki.parse(wiki_records)
    cells = rec.explode_fields(records, []).filter(~F.is_variant_null("value"))
    listed = F.when(jv.value_kind("value") == "list", F.expr("try_cast(value AS array<variant>)")).otherwise(F.array("value"))
    texts = stored(cells.select("key", F.explode(listed).alias("item")).select(
        "key", jv.string_value("item").alias("text")).filter("text IS NOT NULL").distinct(), "field-texts")
    counts = texts.groupBy("key").agg(F.count(F.lit(1)).alias("texts"))
    # A text is held by at most as many fields as there are, and equal lists of fields are counted once.
    together = texts.groupBy("text").agg(F.sort_array(F.collect_set("key")).alias("keys")).filter("size(keys) > 1").groupBy(
        "keys").agg(F.count(F.lit(1)).alias("shared"))
    sharing = _pairs(together, ["shared"]).groupBy("field_a", "field_b").agg(F.sum("shared").alias("shared"))
    filled = records.select(F.sort_array(F.map_keys(F.map_filter("fields", lambda k, v: ~F.is_variant_null(v)))).alias("keys")).distinct()
    clashing = _pairs(filled, []).distinct()
    smaller = F.least("texts_a", "texts_b")
    return (
        sharing.join(clashing, ["field_a", "field_b"], "left_anti")
        .join(counts.select(F.col("key").alias("field_a"), F.col("texts").alias("texts_a")), "field_a")
        .join(counts.select(F.col("key").alias("field_b"), F.col("texts").alias("texts_b")), "field_b")
        .select("field_a", "field_b", "shared", (F.col("shared") / smaller).alias("share")))


def _pairs(key_lists: DataFrame, keep: list[str]) -> DataFrame:
    """All pairs within each sorted list of field names, the smaller name first."""
    first = key_lists.select(*keep, "keys", F.posexplode("keys").alias("at", "field_a"))
    return first.select(*keep, "field_a", F.explode(F.slice("keys", F.col("at") + 2, F.size("keys"))).alias("field_b"))


def text_templates(texts: DataFrame, common_percent: float = 1.0) -> DataFrame:
    """Group texts that differ only in numbers and rare words: (field, template, texts, example).

    ``texts`` has ``field`` and ``text``, neither null. In a template ``#`` stands for a run of digits and ``@`` for a
    word that fewer than ``common_percent`` percent of the field's texts hold. All else
    stays as it is. ``example`` is the smallest text of the template.
    """
    texts = stored(texts.select("field", "text"), "texts")
    sizes = texts.groupBy("field").agg(F.count(F.lit(1)).alias("n"))
    words = texts.select("field", F.explode(F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}+"), F.lit(0)))).alias("word"))
    # At most 100 / common_percent times as many words as a text holds on average.
    common = words.groupBy("field", "word").count().join(sizes, "field").filter(
        F.col("count") * 100 >= common_percent * F.col("n")).groupBy("field").agg(F.collect_set("word").alias("common"))
    parts = F.regexp_extract_all("text", F.lit(r"\p{L}+|[0-9]+|[^\p{L}0-9]+"), F.lit(0))
    shaped = F.transform(parts, lambda part: F.when(part.rlike(r"\A[0-9]"), "#").when(
        part.rlike(r"\A\p{L}") & ~F.array_contains("common", part), "@").otherwise(part))
    return texts.join(F.broadcast(common), "field", "left").withColumn(
        "common", F.coalesce("common", F.array().cast("array<string>"))).select(
        "field", "text", F.array_join(shaped, "").alias("template")).groupBy("field", "template").agg(
        F.count(F.lit(1)).alias("texts"), F.min("text").alias("example"))
