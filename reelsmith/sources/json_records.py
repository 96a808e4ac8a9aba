"""Read JSON objects from files of any size, in order, numbered without gaps.

A file holds one JSON array of objects, or one object per line. Neither has to be read
by one task: Spark cuts the text at every closing brace, at which an object may end, and
whether one does depends on how many braces and quotes came before. So a first pass
sums those up for each input split, the sums of earlier splits tell how each one
begins, and a second pass cuts out the objects. Both read the files in place; only
objects that run across splits are brought together afterwards.

Everything between objects, and the end of every file, is checked, so a cut-off or
malformed file fails the read instead of losing records.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsmith.session import prepare_session, scratch_location

# What may stand before the first object, between two, and after the last one.
BETWEEN = {
    "array": (re.compile(r"\s*\[\s*"), re.compile(r"\s*,\s*"), re.compile(r"\s*\]\s*")),
    "lines": (re.compile(r"\s*"), re.compile(r"[ \t\r]*\n\s*"), re.compile(r"\s*")),
}
NO_OBJECTS = {"array": re.compile(r"\s*\[\s*\]\s*"), "lines": re.compile(r"\s*")}


@dataclass(frozen=True)
class SplitStart:
    """How an input split begins, and whether its file ends in it, with or without a brace."""

    ordinal: int
    form: str
    in_text: bool
    depth: int
    last: bool
    ends_with_brace: bool


def braces_and_quotes(piece: str) -> tuple[int, int, int]:
    """Quotes of a piece, and its opening braces if it begins outside or inside a quoted text."""
    parts = (re.sub(r"\\.", "", piece, flags=re.DOTALL) if "\\" in piece else piece).split('"')
    return len(parts) - 1, sum(p.count("{") for p in parts[::2]), sum(p.count("{") for p in parts[1::2])


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int, int], Iterator[str]]]:
    """The pieces of each split, in order, after its file, first byte and the file's size."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in ("file", "begin", "file_size", "value")), strict=True))
    for split, own in groupby(rows, key=lambda row: row[:3]):
        yield split, (row[3] for row in own)


def _sum_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per split: whether it has an odd number of quotes, and by how much it changes the depth
    if it begins outside or inside a quoted text."""
    for (file, begin, file_size), pieces in _pieces(batches):
        odd, change, opening, size = 0, [0, 0], "", 0
        for piece in pieces:
            opening = opening or piece.lstrip()[:1]
            size += len(piece.encode()) + 1
            quotes, *braces = braces_and_quotes(piece)
            for start in (0, 1):
                inside = start ^ odd
                change[start] += braces[inside] - (not (inside + quotes) % 2)
            odd ^= quotes % 2
        yield pa.RecordBatch.from_pylist([{
            "file": file, "begin": begin, "file_size": file_size, "odd": odd, "outside": change[0], "inside": change[1], "opening": opening, "size": size}])


def _starts(summed: list) -> dict[tuple[str, int], SplitStart]:
    """The beginning of every split, from the sums of the splits before it in its file."""
    starts, ordinal = {}, 0
    for file, own in groupby(sorted(summed, key=lambda r: (r["file"], r["begin"])), key=lambda r: r["file"]):
        splits = list(own)
        opening = next((r["opening"] for r in splits if r["opening"]), "")
        form = "array" if opening == "[" else "lines"
        surplus = sum(r["size"] for r in splits) - splits[0]["file_size"]
        if surplus not in (0, 1):
            raise ValueError(f"{file} can't be read as plain text; is it compressed?")
        in_text = depth = 0
        for r in splits:
            starts[file, r["begin"]] = SplitStart(ordinal, form, bool(in_text), depth, r is splits[-1], surplus == 0)
            depth += r["inside"] if in_text else r["outside"]
            in_text ^= r["odd"]
            ordinal += 1
    return starts


def checked(text: str, form: str) -> str:
    """``text`` if it is one JSON object, on one line where the form asks for it."""

    def refuse(name: str):
        raise ValueError(f"{name} is no JSON value")

    json.loads(text, parse_constant=refuse)
    if form == "lines" and "\n" in text:
        raise ValueError(f"a record runs over several lines: {text[:80]!r}")
    return text


def objects_of_split(pieces: Iterator[str], start: SplitStart, first: bool) -> Iterator[tuple[int, bool, bool, str]]:
    """Objects of a split: number of objects that end before, is it whole, does it end here, and its text."""
    before, between, after = BETWEEN[start.form]
    in_text, depth = start.in_text, start.depth
    held, whole, number, closed = [], False, 0, start.form == "lines"
    following = next(pieces, None)
    while following is not None:
        piece, following = following, next(pieces, None)
        at_end = following is None and start.last
        if depth == 0 and not in_text:
            gap, brace, _ = piece.partition("{")
            allowed = (before if first else between) if brace else NO_OBJECTS[start.form] if first else after
            if not allowed.fullmatch(gap) or (not brace and (not at_end or start.ends_with_brace)):
                raise ValueError(f"unexpected text between records: {gap[:80]!r}")
            if not brace:
                closed = True
                continue
            piece, held, whole = piece[len(gap):], [], True
        first = False
        quotes, *braces = braces_and_quotes(piece)
        depth += braces[in_text]
        in_text ^= bool(quotes % 2)
        held.append(piece)
        if at_end and not start.ends_with_brace:
            break
        held.append("}")
        depth -= not in_text
        if depth == 0 and not in_text:
            text = "".join(held)
            yield number, whole, True, checked(text, start.form) if whole else text
            number, held, whole = number + 1, [], False
    if start.last and (depth or in_text or not closed):
        raise ValueError("the file ends within a record or an array")
    if held:
        yield number, False, False, "".join(held)


def in_groups(rows: Iterator[tuple], characters: int = 1 << 20) -> Iterator[list[tuple]]:
    """Rows in lists, each of about so many characters in the rows' last column."""
    some, size = [], 0
    for row in rows:
        some.append(row)
        size += len(row[-1]) + 100
        if size > characters:
            yield some
            some, size = [], 0
    if some:
        yield some


def read_json_records(spark: SparkSession, path: str) -> DataFrame:
    """Read all objects as ``(rec_pos, body)``, numbered from 0 by file name, then by place in the file.

    ``path`` names uncompressed UTF-8 files, or folders or patterns of them. Each file holds a JSON array of
    objects or one object per line; blank lines and empty files hold none. Where files
    are cut into splits never changes the result. A file that is cut off, holds anything but objects or isn't
    valid JSON fails the call. ``body`` is the object's text as it stands in the file.
    The driver holds one small row per input split.
    """
    prepare_session(spark)
    pieces = spark.read.text(path, lineSep="}").select("value", *[
        F.col(f"_metadata.{name}").alias(alias) for name, alias in (
            ("file_path", "file"), ("file_block_start", "begin"), ("file_size", "file_size"))])
    summed = pieces.mapInArrow(
        _sum_up, "file string, begin long, file_size long, odd long, outside long, inside long, opening string, size long")
    starts = spark.sparkContext.broadcast(_starts(summed.collect()))

    def cut_out(batches):
        for (file, begin, _), own in _pieces(batches):
            start = starts.value[file, begin]
            try:
                for some in in_groups(objects_of_split(own, start, first=begin == 0)):
                    number, whole, ends, body = zip(*some, strict=True)
                    yield pa.RecordBatch.from_pydict({
                        "split": pa.array([start.ordinal] * len(some), pa.int32()), "number": pa.array(number, pa.int64()),
                        "whole": pa.array(whole), "ends": pa.array(ends), "form": pa.array([start.form] * len(some)), "body": pa.array(body)})
            except ValueError as error:
                raise ValueError(f"malformed JSON in {file}: {error}") from error

    target = scratch_location(spark, "json-records")
    pieces.mapInArrow(cut_out, "split int, number long, whole boolean, ends boolean, form string, body string").write.parquet(target)
    found = spark.read.parquet(target)
    # A row per split.
    earlier = found.groupBy("split").agg(F.count_if("ends").alias("n")).select(
        "split", F.coalesce(F.sum("n").over(Window.orderBy("split").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    placed = found.join(F.broadcast(earlier), "split").withColumn("rec_pos", F.col("earlier") + F.col("number"))
    # Objects that run across splits; each split holds at most two parts of such.
    parts = placed.filter("NOT whole").groupBy("rec_pos", "form").agg(F.sort_array(F.collect_list(F.struct("split", "body"))).alias("parts"))

    def check(batches):
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist([{"rec_pos": row["rec_pos"], "body": checked(row["body"], row["form"])}])

    joined = parts.select("rec_pos", "form", F.array_join("parts.body", "").alias("body")).mapInArrow(check, "rec_pos long, body string")
    return placed.filter("whole").select("rec_pos", "body").unionByName(joined)
