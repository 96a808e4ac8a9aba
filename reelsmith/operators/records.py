"""Operators over ragged JSON records held in a ``MAP<STRING, VARIANT>`` column.

Records stay maps until their keys are unified: keys that differ only in case or
blanks survive as distinct entries, and JSON null stays distinct from absence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import json_values as jv
from reelsmith.session import prepare_session


def parse_records(df: DataFrame, body: str = "body", into: str = "fields") -> DataFrame:
    """Add the parsed record map of the JSON object text in ``body``.

    The map is produced by a one-row generator rather than a plain projection.
    Filters on the map (such as key tests) then stay above the parse: the
    optimizer cannot copy a generator's output into a pushed-down filter, so
    each record is parsed exactly once.
    """
    prepare_session(df.sparkSession)
    parsed = F.inline(F.array(F.struct(jv.parse_record(F.col(body)).alias(into))))
    return df.select(*[c for c in df.columns if c != into], parsed)


def explode_fields(df: DataFrame, keep: Sequence[str], fields: str = "fields") -> DataFrame:
    """One row per record and key: ``keep`` columns, ``key`` and its VARIANT ``value``."""
    return df.select(*keep, F.explode(fields).alias("key", "value"))


def key_tests(
    fields: Column, any_of: Sequence[str] = (), all_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> list[Column]:
    """Presence tests in order: one of ``any_of``, each of ``all_of``, none of ``none_of``."""
    tests = []
    if any_of:
        present = F.lit(False)
        for key in any_of:
            present = present | jv.has_key(fields, key)
        tests.append(present)
    tests.extend(jv.has_key(fields, key) for key in all_of)
    tests.extend(~jv.has_key(fields, key) for key in none_of)
    return tests


def filter_by_keys(df: DataFrame, tests: Sequence[Column]) -> DataFrame:
    """Keep records passing every presence test (a JSON null value still counts as present)."""
    keep = F.lit(True)
    for test in tests:
        keep = keep & F.coalesce(test, F.lit(False))
    return df.filter(keep)


def first_failure(tests: Sequence[tuple[str, Column]]) -> Column:
    """The reason attached to the first failing test, null when all pass."""
    reason = F.lit(None).cast("string")
    for name, test in reversed(list(tests)):
        reason = F.when(~F.coalesce(test, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def split_map(fields: Column, keys: Sequence[str]) -> tuple[Column, Column]:
    """(entries whose key is in ``keys``, the other entries)."""
    names = F.array(*[F.lit(k) for k in keys])
    inside = F.map_filter(fields, lambda k, v: F.array_contains(names, k))
    outside = F.map_filter(fields, lambda k, v: ~F.array_contains(names, k))
    return inside, outside


def fold_keys(fields: Column, keys: Sequence[str]) -> tuple[Column, Column]:
    """Move ``keys`` into their own map, null (not empty) when none occurs.

    Returns (folded map or null, remaining fields).
    """
    inside, outside = split_map(fields, keys)
    return F.when(F.size(inside) > 0, inside), outside


def alias_priorities(renames: Sequence[tuple[str, str]]) -> dict[str, list[str]]:
    """Resolve ordered ``old -> new`` renames into source keys per final name.

    Renames apply in order; a rename fires when its old key is present and
    overwrites any value already under the new name. The result maps each final
    name to the keys that can supply its value, highest priority first, the
    name's own key last. Names that are renamed away do not appear.
    """
    sources: dict[str, list[str]] = {}
    for old, new in renames:
        moved = sources.pop(old, [old])
        sources[new] = moved + sources.get(new, [new])
    return sources


def first_present(fields: Column, keys: Sequence[str]) -> Column:
    """The value of the first present key (JSON null included); SQL null when none is."""
    value = F.lit(None).cast("variant")
    for key in reversed(list(keys)):
        value = F.when(jv.has_key(fields, key), fields[key]).otherwise(value)
    return value


def resolve_aliases(fields: Column, renames: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered renames to a record map: each final name gets its winning value."""
    priorities = alias_priorities(renames)
    renamed_away = {old for old, _ in renames} | set(priorities)
    _, untouched = split_map(fields, sorted(renamed_away))
    entries = F.array(
        *[
            F.when(F.exists(F.array(*[F.lit(k) for k in keys]), lambda k: F.map_contains_key(fields, k)),
                   F.struct(F.lit(name).alias("key"), first_present(fields, keys).alias("value")))
            for name, keys in priorities.items()
        ]
    )
    resolved = F.map_from_entries(F.filter(entries, lambda e: e.isNotNull()))
    return F.map_concat(untouched, resolved)


def field_names(df: DataFrame, fields: str = "fields") -> list[str]:
    """The distinct key names over all records, sorted (only names reach the driver)."""
    rows = df.select(F.explode(F.map_keys(fields)).alias("key")).distinct().collect()
    return sorted(row["key"] for row in rows)


def records_to_table(
    df: DataFrame, keep: Sequence[str], fields: str = "fields", names: Sequence[str] | None = None
) -> DataFrame:
    """Widen records to one JSON-text column per key name; absent keys give null.

    Pass ``names`` to fix the columns; otherwise they are the keys seen in the data.
    Names that differ only in letter case get a numeric suffix so every column
    stays addressable.
    """
    names = list(names) if names is not None else field_names(df, fields)
    seen = {name.lower(): 1 for name in keep}
    columns = [F.col(name) for name in keep]
    for name in names:
        folded = name.lower()
        seen[folded] = seen.get(folded, 0) + 1
        alias = name if seen[folded] == 1 else f"{name}__{seen[folded]}"
        columns.append(F.to_json(F.col(fields)[name]).alias(alias))
    return df.select(*columns)


def keys_in_lookup(
    records: DataFrame, lookup: DataFrame, lookup_key: str, fields: str = "fields", fold_case: bool = False
) -> DataFrame:
    """Distinct record keys that equal a lookup entry, with the entry's columns.

    ``lookup`` is a caller-supplied table (for example language names); the join
    runs on the distinct keys, so its size follows the key vocabulary, and Spark
    broadcasts the smaller side only when its measured size allows.
    """
    keys = records.select(F.explode(F.map_keys(fields)).alias("field")).distinct()
    if fold_case:
        return keys.join(lookup, F.lower(keys["field"]) == F.lower(lookup[lookup_key]), "inner").drop(lookup_key)
    return keys.join(lookup.withColumnRenamed(lookup_key, "field"), "field", "inner")


def unified_entries(
    df: DataFrame,
    keep: Sequence[str],
    renames: Sequence[tuple[str, str]],
    fold: Sequence[str] = (),
    fold_name: str = "folded",
    fields: str = "fields",
) -> DataFrame:
    """One row per record and unified field: ``keep`` columns, ``field``, ``value``, ``folded``.

    The same result as folding ``fold`` keys into one map and applying the
    ordered renames, computed without rebuilding maps. Once per record, the
    winning source key of every renamed target (the first present in priority
    order) is found; then each entry is renamed through a constant map and kept
    only when it is its target's winner. Folded keys yield one ``fold_name`` row
    per record (``folded`` true, ``value`` null). Every step is code-generated
    and there is no shuffle.
    """
    record = jv.sql_name(fields)
    groups = dict(alias_priorities(renames))
    if fold:
        groups[fold_name] = list(fold)
    contested = {target: sources for target, sources in groups.items() if len(sources) > 1 or sources[0] != target}
    rename_pairs = [(key, target) for target, sources in contested.items() for key in sources]

    def winning_key(sources: Sequence[str]) -> str:
        cases = " ".join(
            f"WHEN map_contains_key({record}, {jv.sql_string(k)}) THEN {jv.sql_string(k)}" for k in sources
        )
        return f"CASE {cases} END"

    winners = "map(" + ", ".join(f"{jv.sql_string(t)}, {winning_key(src)}" for t, src in contested.items()) + ")"
    renamed = "map(" + ", ".join(f"{jv.sql_string(k)}, {jv.sql_string(t)}" for k, t in rename_pairs) + ")"
    with_winners = df.select(*keep, fields, F.expr(winners).alias("__winners"))
    cells = with_winners.select(*keep, "__winners", F.explode(fields).alias("key", "value"))
    named = cells.select(*keep, "__winners", "key", "value", F.expr(f"coalesce({renamed}[key], key)").alias("field"))
    kept = named.filter(F.col("__winners")[F.col("field")].isNull() | (F.col("__winners")[F.col("field")] == F.col("key")))
    folded = F.col("key").isin(*fold) if fold else F.lit(False)
    return kept.select(*keep, "field", F.when(~folded, F.col("value")).alias("value"), folded.alias("folded"))
