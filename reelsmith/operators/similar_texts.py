"""Pair texts that a few edits turn into each other, without comparing all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece(text: Column, size: Column, number: Column, pieces: int, shift: Column) -> Column:
    """The place where the given piece of a text of ``size`` characters stands, moved by ``shift``; null off its ends."""
    start = F.floor(number * size / pieces)
    length = F.floor((number + 1) * size / pieces) - start
    inside = (start + shift >= 0) & (start + shift + length <= F.char_length(text))
    return F.when(inside, F.struct(
        size.cast("int").alias("size"), number.cast("int").alias("number"),
        F.substring(text, (start + shift + 1).cast("int"), length.cast("int")).alias("piece")))


def pairs_within_edits(texts: DataFrame, others: DataFrame, on: list[str], edits: int = 2) -> DataFrame:
    """Rows of ``texts`` and ``others`` with equal ``on`` columns and at most ``edits`` edits between them.

    Both have a column ``text``; the result has ``on``, ``text``, ``other`` and ``edits``, each
    combination once. An edit inserts, deletes or replaces a character. A text is cut into
    one piece more than there may be edits, so one piece survives them, moved by no more
    places than there are edits. Only pairs that agree on such a piece are compared, and none is missed.
    Null texts pair with nothing.
    """
    pieces = edits + 1
    text, size = F.col("text"), F.char_length("text")
    numbers, shifts = F.sequence(F.lit(0), F.lit(edits)), F.sequence(F.lit(-edits), F.lit(edits))
    own = others.select(*on, text.alias("other"), F.explode(
        F.transform(numbers, lambda i: _piece(text, size, i, pieces, F.lit(0)))).alias("key")).distinct()
    sizes = F.sequence(F.greatest(size - edits, F.lit(0)), size + edits)
    sought = texts.select(*on, "text", F.explode(F.array_distinct(F.array_compact(F.flatten(F.transform(
        sizes, lambda n: F.flatten(F.transform(numbers, lambda i: F.transform(
            shifts, lambda d: _piece(text, n, i, pieces, d)))))))) ).alias("key")).distinct()
    met = sought.join(own, [*on, "key"]).select(*on, "text", "other").distinct()
    return met.withColumn("edits", F.levenshtein("text", "other", edits)).filter("edits >= 0")
