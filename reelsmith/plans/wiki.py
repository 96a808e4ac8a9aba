"""Cleaning plan for encyclopedia film records.

Stages, each a DataFrame transformation:

1. ``parse``           -- body text -> ``fields MAP<STRING, VARIANT>``
2. ``select_films``    -- keep single-film records (director key, link key, no episode count)
3. ``add_ids``         -- derive the film-database id from the link
4. ``deduplicate``     -- first record per id in source order
5. ``unify``           -- fold alternate titles into ``alt_titles``, resolve field aliases
6. parsed values       -- money, dates and running times from the flattened field text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelsmith.functions import dates, durations, ids, money
from reelsmith.functions import json_values as jv
from reelsmith.operators import records as rec
from reelsmith.operators import relational
from reelsmith.plans import film_rules as rules

FIELD_SOURCES = rec.alias_priorities(rules.FIELD_RENAMES)
RENAMED_AWAY = {old for old, _ in rules.FIELD_RENAMES} - set(FIELD_SOURCES)


def parse(wiki_records: DataFrame) -> DataFrame:
    """``(rec_pos, body, fields)``; every record is kept, nothing deduplicated."""
    return rec.parse_records(wiki_records.select("rec_pos", "body"))


def film_tests(fields: Column) -> list[tuple[str, Column]]:
    """The single-film tests in order, each with the reason given when it fails."""
    has_director, has_link, not_series = rec.key_tests(
        fields, any_of=rules.DIRECTOR_KEYS, all_of=[rules.LINK_KEY], none_of=[rules.SERIES_KEY]
    )
    return [("no_director", has_director), ("no_imdb_link", has_link), ("series", not_series)]


def is_film(fields: Column) -> Column:
    keep = F.lit(True)
    for _, test in film_tests(fields):
        keep = keep & F.coalesce(test, F.lit(False))
    return keep


def select_films(records: DataFrame) -> DataFrame:
    return records.filter(is_film(F.col("fields")))


def rejected(records: DataFrame) -> DataFrame:
    """Records that are not single films, with the first failing test's reason."""
    reason = rec.first_failure(film_tests(F.col("fields")))
    return records.select("rec_pos", reason.alias("reason"), "body").filter(F.col("reason").isNotNull())


def add_ids(films: DataFrame) -> DataFrame:
    """Add ``imdb_link`` (the link when it is text) and ``imdb_id`` derived from it."""
    with_link = films.withColumn("v_link", jv.field_value("fields", rules.LINK_KEY))
    with_link = with_link.withColumn("imdb_link", jv.string_value("v_link")).drop("v_link")
    return with_link.withColumn("imdb_id", ids.title_id(F.col("imdb_link")))


def deduplicate(films: DataFrame) -> DataFrame:
    """One film record per ``imdb_id`` (null ids form one group): the smallest ``rec_pos``."""
    return relational.first_per_key(films, "imdb_id", "rec_pos")


def unified_value(name: str, fields: str = "fields") -> Column:
    """A field's value after alias resolution, without building the whole map."""
    if name in FIELD_SOURCES:
        return jv.first_present(fields, FIELD_SOURCES[name])
    if name in RENAMED_AWAY or name in rules.ALT_TITLE_KEYS:
        return F.lit(None).cast("variant")
    return jv.field_value(fields, name)


def unify(films: DataFrame) -> DataFrame:
    """Replace ``fields`` by the unified map and add ``alt_titles`` (null when none)."""
    alt_titles, rest = rec.fold_keys(F.col("fields"), rules.ALT_TITLE_KEYS)
    return films.withColumn("alt_titles", alt_titles).withColumn("fields", rec.resolve_aliases(rest, rules.FIELD_RENAMES))


def deduplicated_films(wiki_records: DataFrame) -> DataFrame:
    """Parsed, selected, identified and deduplicated film records (fields not yet unified)."""
    return deduplicate(identified_films(wiki_records))


def budget_text(text: Column) -> Column:
    """Budget text with a money range rewritten to its upper end."""
    return money.collapse_ranges(text)


# Unified fields whose values later stages read, with the working column names.
VALUE_FIELDS = (
    ("title", "v_title"), ("url", "v_url"), ("Language", "v_language"), ("Box office", "v_box_office"),
    ("Budget", "v_budget"), ("Release date", "v_release_date"), ("Running time", "v_running_time"),
) + tuple((name, "v_" + out) for name, out in rules.CREDIT_COLUMNS)


def values(films: DataFrame) -> DataFrame:
    """Add the typed encyclopedia values to film records, one stage per step.

    Each stage refers to the columns of the one before, so an expression
    (say the matched date text) is computed once per row and the plan stays
    small. Columns a caller does not select are pruned away by the optimizer.

    Added: ``title_wiki``, ``wikipedia_url``, ``language`` (JSON text),
    ``box_office_text``, ``budget_raw_text``, ``budget_text`` (range rewritten), ``release_date_text``,
    ``running_time_text``, ``box_office``, ``budget_wiki``, ``budget_cited``
    (citation marks removed), ``release_date_wiki``, ``running_time`` and the
    credit lists (``country``, ``director``, ...).
    """
    raw = films.select("*", *[unified_value(name).alias(col) for name, col in VALUE_FIELDS])
    credits = [jv.text_list("v_" + out).alias(out) for _, out in rules.CREDIT_COLUMNS]
    texts = raw.select(
        *films.columns,
        jv.string_value("v_title").alias("title_wiki"),
        jv.string_value("v_url").alias("wikipedia_url"),
        F.when(~F.is_variant_null("v_language"), jv.canonical_value("v_language")).alias("language"),
        jv.flattened_text("v_box_office").alias("box_office_text"),
        jv.flattened_text("v_budget").alias("budget_raw_text"),
        jv.flattened_text("v_release_date").alias("release_date_text"),
        jv.flattened_text("v_running_time").alias("running_time_text"),
        *credits,
    )
    rewritten = texts.withColumn("budget_text", budget_text(F.col("budget_raw_text")))
    matched = rewritten.select(
        "*",
        money.amount_match(F.col("box_office_text")).alias("m_box_office"),
        money.amount_match(F.col("budget_text")).alias("m_budget"),
        money.amount_match(money.strip_citations(F.col("budget_text"))).alias("m_budget_cited"),
        dates.date_match(F.col("release_date_text")).alias("m_release_date"),
        durations.minutes(F.col("running_time_text")).alias("running_time"),
    )
    parsed = matched.select(
        "*",
        money.dollars_from_match(F.col("m_box_office")).alias("box_office"),
        money.dollars_from_match(F.col("m_budget")).alias("budget_wiki"),
        money.dollars_from_match(F.col("m_budget_cited")).alias("budget_cited"),
        dates.date_from_match(F.col("m_release_date")).alias("release_date_wiki"),
    )
    return parsed.drop("m_box_office", "m_budget", "m_budget_cited", "m_release_date")


def film_columns(films: DataFrame) -> DataFrame:
    """One row per film-database id with the typed columns later stages use.

    Values are parsed before deduplication, so the narrow rows are shuffled and not
    the whole records.
    """
    typed = values(films.filter(F.col("imdb_id").isNotNull())).select(
        "imdb_id", "rec_pos", "title_wiki", "release_date_wiki", "running_time", "budget_wiki", "box_office",
        "wikipedia_url", "imdb_link", "language", *[out for _, out in rules.CREDIT_COLUMNS],
    )
    return deduplicate(typed)


def identified_films(wiki_records: DataFrame) -> DataFrame:
    """Parsed, selected and identified film records, later copies included."""
    return add_ids(select_films(parse(wiki_records)))


def unified_entries(films: DataFrame) -> DataFrame:
    """``(rec_pos, field, value, folded)``: each film's unified fields, ``alt_titles`` folded."""
    return rec.unified_entries(
        films, ["rec_pos"], rules.FIELD_RENAMES, fold=rules.ALT_TITLE_KEYS, fold_name="alt_titles"
    )


def flattened_fields(films: DataFrame) -> DataFrame:
    """One row per film and unified field whose value is not JSON null, with its flattened text.

    ``alt_titles`` counts as a field holding an object, so its text is null.
    """
    cells = unified_entries(films).filter(F.col("folded") | ~F.is_variant_null("value"))
    return cells.select("rec_pos", "field", jv.flattened_text("value").alias("text"))


def duplicate_records(films_with_ids: DataFrame) -> DataFrame:
    """Film records dropped as later copies, with the kept record and whether bodies match.

    One map-side combined aggregate finds, per id, the kept position and the kept
    body's digest; one null-safe join brings them to every copy.
    """
    keyed = films_with_ids.select("rec_pos", "imdb_id", F.sha2(jv.canonical_json("fields"), 256).alias("canon"))
    firsts = keyed.groupBy(F.col("imdb_id").alias("first_id")).agg(
        F.min("rec_pos").alias("kept_rec_pos"), F.min_by("canon", "rec_pos").alias("kept_canon")
    )
    paired = keyed.join(firsts, F.col("imdb_id").eqNullSafe(F.col("first_id")), "inner")
    copies = paired.filter(F.col("rec_pos") != F.col("kept_rec_pos"))
    return copies.select(
        "rec_pos",
        "imdb_id",
        "kept_rec_pos",
        F.coalesce(F.col("canon") == F.col("kept_canon"), F.lit(False)).alias("identical"),
    )
