"""The catalogue's list texts, such as ``[{'id': 18, 'name': 'Drama'}]``, as rows."""

from __future__ import annotations

import ast
import warnings
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LIST_COLUMNS = ("belongs_to_collection", "genres", "production_companies", "production_countries", "spoken_languages")
CODE_KEYS = ("id", "iso_3166_1", "iso_639_1")
ENTRY_SCHEMA = "line_no bigint, field string, position int, code string, name string, unread string"


def _as_text(value) -> str | None:
    return None if value is None else str(value)


def read_entries(text: str) -> list[tuple[str | None, str | None]] | None:
    """(code, name) of each dictionary in a Python literal; None when the text is no such list.

    The code is the value of the first of ``CODE_KEYS`` present. A single dictionary is a list of one.
    """
    try:
        with warnings.catch_warnings():
            warnings.simplefilter("ignore")  # unknown escapes such as \/ stand for themselves
            value = ast.literal_eval(text)
        items = [value] if isinstance(value, dict) else value
        if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
            return None
        entries = [(_as_text(next((item[k] for k in CODE_KEYS if k in item), None)), _as_text(item.get("name"))) for item in items]
        "".join(part or "" for entry in entries for part in entry).encode()  # half a surrogate pair is no text
    except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
        return None
    return entries


def _entry_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in ENTRY_SCHEMA.split(", ")]
    types = [pa.int64(), pa.string(), pa.int32(), pa.string(), pa.string(), pa.string()]
    for batch in batches:
        rows = []
        for line_no, field, text in zip(*(column.to_pylist() for column in batch.columns)):
            entries = read_entries(text)
            if entries is None:
                rows.append((line_no, field, None, None, None, text))
            else:
                rows.extend((line_no, field, i, code, name, None) for i, (code, name) in enumerate(entries, 1))
        columns = list(zip(*rows)) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def listed_entries(lines: DataFrame) -> DataFrame:
    """One row per dictionary in the list columns of ``lines``.

    A text that cannot be read gives one row with a null ``position`` and the text in ``unread``.
    """
    cells = F.array(*[F.struct(F.lit(name).alias("field"), F.col(name).alias("text")) for name in LIST_COLUMNS])
    texts = lines.select("line_no", F.inline(cells)).filter(F.col("text").isNotNull())
    return texts.mapInArrow(_entry_batches, ENTRY_SCHEMA)
