"""Rearrange texts so that a model learns to fill in a middle part.

A text of n units (a run of ASCII letters, or any other single character) is cut after
a and after b of them. The three parts are captured in one match of a pattern made for
the row, whose groups repeat the unit exactly a and b - a times, and the replacement
puts them into their new order. Quantifiers are possessive, so the match never goes back and
its memory doesn't grow with the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARK = "<[PSM]>"
UNIT = "(?:[A-Za-z]++|[^A-Za-z])"

# Units are counted in blocks, as a count makes an array of all that it finds.
BLOCK_UNITS = 512
FULL_BLOCK = rf"\G{UNIT}{{{BLOCK_UNITS}}}+"


def unit_count(text: Column) -> Column:
    """How many units a text has."""
    rest = F.regexp_replace(text, FULL_BLOCK, "")
    return (F.regexp_count(text, F.lit(FULL_BLOCK)).cast("long") * BLOCK_UNITS
            + F.regexp_count(rest, F.lit(UNIT)))


def restored(output: Column, form: Column) -> Column:
    """The original text of an output of ``fill_in_middle``."""
    part = F.split(output, ANY_MARK)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """Per row: doc_id, n (units), form, output, prefix_chars and middle_chars.

    ``form`` is psm (prefix, suffix, middle), spm (suffix, prefix, middle) or plain, where
    the text stays as it is. ``plain_percent`` of the texts are left plain, and so are
    empty ones and those that hold a mark already; ``suffix_first_percent`` of the others are spm.
    Cuts and forms are drawn from the SHA-256 of seed and id, so a repeated run gives the
    same output, and repeated rows are treated alike. The parts' lengths are in code points, null for
    plain texts. A null text is empty; a null id is drawn as an id without digits. Other
    columns are ignored, and no rows in give no rows out.
    """
    text, n = F.col("text"), F.col("n")
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    drawn = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id", "text", unit_count(text).alias("n"),
        *[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(f"h{i + 1}") for i in range(4)])
    first, second = F.col("h1") % (n + 1), F.col("h2") % (n + 1)
    form = (F.when((text == "") | text.rlike(ANY_MARK) | (F.col("h3") % 100 >= 100 - plain_percent), "plain")
            .when(F.col("h4") % 100 < suffix_first_percent, "spm").otherwise("psm"))
    planned = drawn.select("doc_id", "text", "n", form.alias("form"),
                           F.least(first, second).alias("a"), F.greatest(first, second).alias("b"))
    whole = F.format_string(rf"\A(%s{{%d}}+)(%s{{%d}}+)((?s:.*+))", F.lit(UNIT), F.col("a"), F.lit(UNIT), F.col("b") - F.col("a"))
    order = F.when(F.col("form") == "psm", f"{PREFIX}$1{SUFFIX}$3{MIDDLE}$2").otherwise(f"{SUFFIX}$3{PREFIX}$1{MIDDLE}$2")
    formatted = planned.select(
        "doc_id", "n", "form",
        F.when(F.col("form") == "plain", text).otherwise(F.regexp_replace(text, whole, order)).alias("output"))
    part = F.split("output", ANY_MARK)
    return formatted.select(
        "*", F.when(F.col("form") == "psm", F.char_length(part[1])).when(
            F.col("form") == "spm", F.char_length(part[2])).cast("long").alias("prefix_chars"),
        F.when(F.col("form") != "plain", F.char_length(part[3])).cast("long").alias("middle_chars"))


def filled_in_middle_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Forms, part lengths and digests of outputs and restored texts of all documents in ``folder``."""
    made = fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet"))
    return made.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
