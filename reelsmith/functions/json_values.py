"""Expressions over JSON records held as ``MAP<STRING, VARIANT>``.

A raw record is one JSON object whose keys vary from record to record. Parsing
it into a map keeps every key exactly as written (case, blanks, Unicode) and
each value in its JSON form, so a string stays distinct from a list and JSON
``null`` stays distinct from an absent key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_TYPE = "map<string,variant>"


def parse_record(body: Column) -> Column:
    """Parse JSON object text into a key -> value map.

    A repeated key keeps its last value (the session must allow duplicate keys,
    see ``reelsmith.session``). Text that is not a JSON object gives null.
    """
    return F.try_parse_json(body).try_cast(RECORD_TYPE)


_NUMBER = (
    "CASE WHEN startswith(schema_of_variant({v}), 'DECIMAL') OR schema_of_variant({v}) IN ('BIGINT', 'DOUBLE', 'FLOAT') "
    "THEN CASE WHEN abs(try_cast({v} AS double)) < 1e15 THEN CAST(try_cast({v} AS double) AS string) ELSE to_json({v}) END "
    "ELSE to_json({v}) END"
)


def _canonical(value: str) -> str:
    items = f"transform(try_cast({value} AS array<variant>), i -> coalesce({_NUMBER.format(v='i')}, 'null'))"
    return (f"CASE WHEN startswith(schema_of_variant({value}), 'ARRAY') THEN concat('[', array_join({items}, ','), ']') "
            f"ELSE {_NUMBER.format(v=value)} END")


def canonical_value(value: str) -> Column:
    """The VARIANT column ``value`` as JSON text that is equal for equal values, whatever the spelling of numbers."""
    return F.expr(_canonical(sql_name(value)))


def canonical_json(fields: str) -> Column:
    """A record map column as text that is equal for equal JSON objects, for comparing records.

    Keys are sorted and numbers brought to one form (``100`` and ``1e2`` are equal), also
    inside lists.
    """
    record = sql_name(fields)
    return F.expr(
        f"array_join(transform(array_sort(map_keys({record})), k -> concat(to_json(named_struct('key', k)), "
        f"{_canonical(record + '[k]')})), ',')")


def has_key(record: Column, key: str) -> Column:
    """True when the key is present, even with a JSON null value.

    Tests the keys only: looking a value up would materialise the VARIANT
    (with its metadata), which costs several times more.
    """
    return F.map_contains_key(record, F.lit(key))


def has_value(record: Column, key: str) -> Column:
    """True when the key is present and its value is not JSON null."""
    return has_key(record, key) & ~F.is_variant_null(record[key])


def sql_name(name: str) -> str:
    """A column name quoted for a SQL expression."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _expr(template: str, value: str) -> Column:
    return F.expr(template.format(v=sql_name(value)))


_KIND = (
    "CASE WHEN {v} IS NULL THEN NULL WHEN schema_of_variant({v}) = 'STRING' THEN 'string' "
    "WHEN startswith(schema_of_variant({v}), 'ARRAY') THEN 'list' "
    "WHEN startswith(schema_of_variant({v}), 'OBJECT') THEN 'object' "
    "WHEN schema_of_variant({v}) = 'BOOLEAN' THEN 'boolean' "
    "WHEN schema_of_variant({v}) = 'VOID' THEN 'null' ELSE 'number' END"
)
_STRING = "CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') END"
_ELEMENTS = (
    "transform(try_cast({v} AS array<variant>), e -> CASE WHEN schema_of_variant(e) = 'STRING' "
    "THEN variant_get(e, '$', 'string') ELSE to_json(e) END)"
)
_FLAT = (
    "CASE WHEN schema_of_variant({v}) = 'STRING' THEN variant_get({v}, '$', 'string') "
    "WHEN startswith(schema_of_variant({v}), 'ARRAY') THEN array_join(" + _ELEMENTS + ", ' ') END"
)
_LIST = (
    "CASE WHEN schema_of_variant({v}) = 'STRING' THEN array(variant_get({v}, '$', 'string')) "
    "WHEN startswith(schema_of_variant({v}), 'ARRAY') THEN " + _ELEMENTS + " END"
)


def value_kind(value: str) -> Column:
    """One of string, list, object, boolean, null or number, for the VARIANT column ``value``."""
    return _expr(_KIND, value)


def json_text(value: Column) -> Column:
    """The value rendered as JSON text; JSON null gives the text ``null``."""
    return F.to_json(value)


def string_value(value: str) -> Column:
    """The VARIANT column's value when it is a JSON string, else null."""
    return _expr(_STRING, value)


def element_texts(value: str) -> Column:
    """A list's elements as texts (strings as themselves, others as JSON), else null."""
    return _expr(_ELEMENTS, value)


def flattened_text(value: str) -> Column:
    """A string as is; a list's element texts joined by one space; otherwise null."""
    return _expr(_FLAT, value)


def text_list(value: str) -> Column:
    """A string as a one-element list, a list as its element texts; else null."""
    return _expr(_LIST, value)


def field_value(fields: str, key: str) -> Column:
    """The value under ``key`` of the record map column ``fields`` (null when absent)."""
    return F.expr(f"{sql_name(fields)}[{sql_string(key)}]")


def first_present(fields: str, keys) -> Column:
    """The value of the first present key (JSON null included); SQL null when none is."""
    record = sql_name(fields)
    cases = " ".join(
        f"WHEN map_contains_key({record}, {sql_string(k)}) THEN {record}[{sql_string(k)}]" for k in keys
    )
    return F.expr(f"CASE {cases} ELSE CAST(NULL AS VARIANT) END")
