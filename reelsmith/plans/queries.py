"""Named film-data jobs, each a function of ``(spark, folder)`` returning a DataFrame.

``folder`` holds the film tables as Parquet (see ``reelsmith.sources.tables``).
Every job reads whole tables; nothing is sampled or capped unless the job is a
sample or a top-k by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelsmith.functions import dates, durations, money
from reelsmith.functions import json_values as jv
from reelsmith.operators import aggregate, profile, sampling
from reelsmith.operators import records as rec
from reelsmith import streaming
from reelsmith.plans import catalogue as cat
from reelsmith.plans import catalogue_lists, discovery, etl, hackathon, identities, matching, people, popularity, recommendations
from reelsmith.plans import film_rules as rules
from reelsmith.plans import movies as mov
from reelsmith.plans import ratings as rat
from reelsmith.plans import similar_films as similar
from reelsmith.plans import wiki
from reelsmith.session import cut_lineage, scratch_location
from reelsmith.sources import sinks
from reelsmith.sources.tables import CATALOGUE_SCHEMA, FilmTables, table_path


def _tables(spark: SparkSession, folder: str) -> FilmTables:
    return FilmTables(spark, folder)


# ---------------------------------------------------------------- encyclopedia records


def read_wiki_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's top-level fields: position, exact key and the value as JSON text."""
    records = wiki.parse(_tables(spark, folder).wiki_records())
    cells = rec.explode_fields(records, ["rec_pos"])
    return cells.select("rec_pos", "key", jv.json_text(F.col("value")).alias("value"))


def wiki_film_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records describing single films, body unchanged."""
    return wiki.select_films(wiki.parse(_tables(spark, folder).wiki_records())).select("rec_pos", "body")


def wiki_rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Records that are not single films, with the first reason each fails."""
    return wiki.rejected(wiki.parse(_tables(spark, folder).wiki_records()))


def _films(spark: SparkSession, folder: str) -> DataFrame:
    return wiki.select_films(wiki.parse(_tables(spark, folder).wiki_records()))


def wiki_alt_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Each film record's alternate-title fields in one map of JSON texts (null when none)."""
    alt, _ = rec.fold_keys(F.col("fields"), rules.ALT_TITLE_KEYS)
    return _films(spark, folder).select(
        "rec_pos", F.transform_values(alt, lambda k, v: F.to_json(v)).alias("alt_titles")
    )


def wiki_alias_fields(spark: SparkSession, folder: str) -> DataFrame:
    """The ten unified credit and detail fields per film record, as JSON text."""
    values = _films(spark, folder).select(
        "rec_pos", *[wiki.unified_value(name).alias(out) for name, out in rules.UNIFIED_FIELD_COLUMNS]
    )
    return values.select(
        "rec_pos", *[F.when(~F.is_variant_null(out), F.to_json(out)).alias(out) for _, out in rules.UNIFIED_FIELD_COLUMNS]
    )


def wiki_imdb_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each film record's link (when text) and the id derived from it."""
    return wiki.add_ids(_films(spark, folder)).select("rec_pos", "imdb_link", "imdb_id")


def wiki_dedup_films(spark: SparkSession, folder: str) -> DataFrame:
    """One film record per id, the first in source order."""
    return wiki.deduplicated_films(_tables(spark, folder).wiki_records()).select("rec_pos", "imdb_id")


def wiki_duplicate_records(spark: SparkSession, folder: str) -> DataFrame:
    """Later copies of a film record, with the kept record and whether the bodies match."""
    return wiki.duplicate_records(wiki.add_ids(_films(spark, folder)))


def _unified(spark: SparkSession, folder: str) -> DataFrame:
    return wiki.unify(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))


def wiki_flattened_text(spark: SparkSession, folder: str) -> DataFrame:
    """Each non-null field of the deduplicated films as one text."""
    return wiki.flattened_fields(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))


def wiki_records_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated films widened to one JSON-text column per field name seen.

    Folded alternate titles replace a record's own ``alt_titles`` field. The films are
    materialised once, for the field names and for the table.
    """
    folded = F.col("alt_titles").isNotNull()
    others = F.map_filter("fields", lambda k, _: (k != "alt_titles") | ~folded)
    titles = F.when(folded, F.create_map(F.lit("alt_titles"), F.parse_json(F.to_json("alt_titles")))).otherwise(
        F.create_map().cast("map<string,variant>"))
    unified = _unified(spark, folder).select("rec_pos", "imdb_id", F.map_concat(others, titles).alias("fields"))
    return rec.records_to_table(cut_lineage(unified), ["rec_pos", "imdb_id"])


def _dedup_values(spark: SparkSession, folder: str, name: str, column: str) -> DataFrame:
    dedup = wiki.values(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))
    return dedup.select("rec_pos", "imdb_id", F.col(column).alias(name))


def wiki_box_office(spark: SparkSession, folder: str) -> DataFrame:
    """Box-office text of each deduplicated film as dollars."""
    return _dedup_values(spark, folder, "box_office", "box_office")


def wiki_budget(spark: SparkSession, folder: str) -> DataFrame:
    """Budget text as dollars, a range read as its upper end."""
    return _dedup_values(spark, folder, "budget", "budget_wiki")


def wiki_budget_citations_stripped(spark: SparkSession, folder: str) -> DataFrame:
    """Budget text as dollars after also removing citation marks."""
    return _dedup_values(spark, folder, "budget", "budget_cited")


def wiki_release_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Release date extracted from the free-text release field."""
    return _dedup_values(spark, folder, "release_date", "release_date_wiki")


def wiki_running_times(spark: SparkSession, folder: str) -> DataFrame:
    """Running-time text as minutes."""
    return _dedup_values(spark, folder, "running_time", "running_time")


def wiki_sparse_columns(spark: SparkSession, folder: str) -> DataFrame:
    """How often each field is filled among deduplicated films, and whether it is kept.

    ``imdb_id`` is the derived one, which every film has a row for; these rows
    also give the number of films.
    """
    dedup = wiki.deduplicated_films(_tables(spark, folder).wiki_records()).select("rec_pos", "imdb_id", "fields")
    cells = wiki.unified_entries(dedup).filter("field <> 'imdb_id'").select(
        "field", (F.col("folded") | ~F.is_variant_null("value")).alias("filled"))
    ids = dedup.select(F.lit("imdb_id").alias("field"), F.col("imdb_id").isNotNull().alias("filled"))
    per_field = cells.unionByName(ids).groupBy("field").agg(
        F.count_if("filled").alias("non_null"), F.count(F.lit(1)).alias("present"))
    films = F.max(F.when(F.col("field") == "imdb_id", F.col("present"))).over(Window.partitionBy(F.lit(0)))
    return per_field.select("field", films.alias("rows"), "non_null").select(
        "*", ((F.col("rows") - F.col("non_null")) < F.lit(rules.SPARSE_NULL_SHARE) * F.col("rows")).alias("kept"))


def wiki_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated films whose money, date or duration text yields no value."""
    dedup = wiki.values(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))
    checks = [
        ("Box office", "box_office_text", F.col("box_office").isNull()),
        ("Budget", "budget_raw_text", F.col("budget_wiki").isNull()),
        ("Release date", "release_date_text", F.col("release_date_wiki").isNull()),
        ("Running time", "running_time_text", F.col("running_time") == 0),
    ]
    cells = dedup.select(
        "rec_pos",
        F.inline(F.array(*[
            F.struct(F.lit(n).alias("field"), F.col(t).alias("text"), failed.alias("failed")) for n, t, failed in checks
        ])),
    )
    return cells.filter(F.col("text").isNotNull() & F.col("failed")).select("rec_pos", "field", "text")


def wiki_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each exact key with the kinds of value it holds and how many records hold it."""
    return profile.key_profile(wiki.parse(_tables(spark, folder).wiki_records()))


def wiki_non_string_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Film-record values that are neither text nor JSON null."""
    cells = rec.explode_fields(_films(spark, folder), ["rec_pos"]).select(
        "rec_pos", "key", jv.value_kind("value").alias("value_kind"), jv.json_text(F.col("value")).alias("value")
    )
    return cells.filter(~F.col("value_kind").isin("string", "null"))


def wiki_language_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Film-record keys that are language names, with the lookup's code."""
    names = _tables(spark, folder).language_names().select("name", "code")
    return rec.keys_in_lookup(_films(spark, folder), names, "name")


def wiki_language_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The encyclopedia Language value over joined films, a list counted as one value."""
    films = _joined_films(spark, folder)
    return aggregate.value_counts(films, "language", "language", "films", keep_null=True)


def wiki_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Record counts at each cleaning stage, in one pass."""
    records = wiki.add_ids(wiki.parse(_tables(spark, folder).wiki_records()))
    film = wiki.is_film(F.col("fields"))
    film_id = F.when(film, F.col("imdb_id"))
    return records.agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(film).alias("film_records"),
        F.count_if(film & jv.has_value(F.col("fields"), "url")).alias("url_filled"),
        (F.count_distinct(film_id) + F.coalesce(F.max(F.when(film & F.col("imdb_id").isNull(), 1).otherwise(0)), F.lit(0)))
        .cast("bigint").alias("films"),
        F.count_distinct(film_id).alias("films_with_id"),
    )


def wiki_records_head(spark: SparkSession, folder: str) -> DataFrame:
    """The first five records in source order."""
    return sampling.head(_tables(spark, folder).wiki_records(), "rec_pos", 5)


def wiki_records_all_but_last(spark: SparkSession, folder: str) -> DataFrame:
    """Every record position except the last five."""
    return sampling.all_but_last(_tables(spark, folder).wiki_records().select("rec_pos"), "rec_pos", 5)


def wiki_urls_with_key(spark: SparkSession, folder: str, key: str = "Arabic") -> DataFrame:
    """Links of film records carrying a non-null value under ``key``."""
    films = _films(spark, folder).filter(jv.has_value(F.col("fields"), key))
    return films.select("rec_pos", jv.field_value("fields", "url").alias("v_url")).select(
        "rec_pos", jv.string_value("v_url").alias("url")
    )


# ---------------------------------------------------------------- catalogue


def _catalogue(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).film_metadata()


def catalogue_clean(spark: SparkSession, folder: str) -> DataFrame:
    """Kept catalogue lines with typed fields; fails when a kept value cannot be typed."""
    return cat.clean(_catalogue(spark, folder))


def catalogue_cast_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every kept value the strict typing cannot convert."""
    return cat.cast_violations(_catalogue(spark, folder))


def catalogue_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped because they are not marked adult False."""
    return cat.rejected_lines(_catalogue(spark, folder))


def catalogue_lenient_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Numeric text columns of every line, bad text as null."""
    return cat.lenient_numbers(_catalogue(spark, folder))


def catalogue_lines_with_imdb_id(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose film-database id is present."""
    return _catalogue(spark, folder).filter(F.col("imdb_id").isNotNull()).select("line_no", "imdb_id")


def catalogue_duplicate_imdb_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ids on two or more kept lines."""
    return cat.duplicate_imdb_ids(cat.film_ids(_catalogue(spark, folder)))


def catalogue_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and filled counts of every catalogue column."""
    return profile.null_profile(_catalogue(spark, folder), CATALOGUE_SCHEMA.fieldNames())


def catalogue_adult_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each raw adult flag text."""
    return aggregate.value_counts(_catalogue(spark, folder), "adult", "adult", "lines")


def catalogue_video_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each raw video flag text among kept lines."""
    return aggregate.value_counts(cat.kept_lines(_catalogue(spark, folder)), "video", "video", "lines")


def adult_domain_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose adult flag is neither True nor False."""
    lines = _catalogue(spark, folder)
    return lines.filter(profile.outside_domain(F.col("adult"), ["True", "False"])).select("line_no", "adult", "id")


def catalogue_tail(spark: SparkSession, folder: str) -> DataFrame:
    """The last five catalogue lines, all columns raw."""
    return sampling.tail(_catalogue(spark, folder), "line_no", 5)


def catalogue_describe_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the cleaned numeric catalogue columns."""
    clean = cat.clean(_catalogue(spark, folder))
    return aggregate.describe_numeric(clean, ["budget", "revenue", "runtime", "popularity", "vote_average", "vote_count"])


def catalogue_listed_entries(spark: SparkSession, folder: str, unread_target: str | None = None) -> DataFrame:
    """Genres, companies, countries, languages and collections of kept lines, one row per list entry.

    Texts that cannot be read are appended, with their line and field, to ``unread_target``
    (a fresh working table unless given).
    """
    cells = cut_lineage(catalogue_lists.listed_entries(cat.kept_lines(_catalogue(spark, folder))))
    unread = cells.filter("position IS NULL").select("line_no", "field", F.col("unread").alias("text"))
    sinks.append_table(unread, unread_target or scratch_location(spark, "unread-lists"))
    return cells.filter("position IS NOT NULL").drop("unread")


# ---------------------------------------------------------------- pattern coverage


def _money_coverage(spark: SparkSession, folder: str, column: str) -> DataFrame:
    dedup = wiki.values(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))
    texts = dedup.select("rec_pos", F.col(column).alias("text")).filter(F.col("text").isNotNull())
    return texts.select(
        "rec_pos",
        "text",
        F.coalesce(money.has_worded_amount(F.col("text")), F.lit(False)).alias("form_one"),
        F.coalesce(money.has_grouped_amount(F.col("text")), F.lit(False)).alias("form_two"),
    )


def budget_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which range-rewritten budget texts the two money forms recognise."""
    return _money_coverage(spark, folder, "budget_text")


def box_office_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which box-office texts the two money forms recognise."""
    return _money_coverage(spark, folder, "box_office_text")


def running_time_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Which running-time texts are plain minute counts."""
    dedup = wiki.values(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))
    texts = dedup.select("rec_pos", F.col("running_time_text").alias("text"))
    return texts.filter(F.col("text").isNotNull()).select(
        "rec_pos",
        "text",
        durations.is_minutes_only(F.col("text")).alias("minutes_only"),
        durations.starts_with_minutes(F.col("text")).alias("starts_with_m"),
    )


def release_date_pattern_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """The first date form each release-date text matches, ignoring case."""
    dedup = wiki.values(wiki.deduplicated_films(_tables(spark, folder).wiki_records()))
    texts = dedup.select("rec_pos", F.col("release_date_text").alias("text")).filter(F.col("text").isNotNull())
    matched = texts.withColumn("matched", dates.date_match(F.col("text"), ignore_case=True))
    return matched.select("rec_pos", "text", "matched", dates.date_shape(F.col("matched"), ignore_case=True).alias("form"))


# ---------------------------------------------------------------- joined films


def _pairs(spark: SparkSession, folder: str) -> DataFrame:
    tables = _tables(spark, folder)
    return mov.joined_pairs(tables.wiki_records(), tables.film_metadata())


def _joined_films(spark: SparkSession, folder: str) -> DataFrame:
    return mov.joined_films(_pairs(spark, folder))


def wiki_catalogue_join(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated films paired with every kept catalogue line of the same id."""
    return _pairs(spark, folder).select(*mov.JOIN_COLUMNS)


def release_date_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose release dates are too far apart to be one film."""
    return mov.release_date_outliers(_pairs(spark, folder)).select(
        "rec_pos", "line_no", "imdb_id", "release_date_wiki", "release_date_kaggle"
    )


def reconciled_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Runtime, budget and revenue from the catalogue, the encyclopedia filling in for 0."""
    r = mov.reconciled(_joined_films(spark, folder))
    return r.select(
        "rec_pos", "line_no", F.col("runtime_r").alias("runtime"), F.col("budget_r").alias("budget"),
        F.col("revenue_r").alias("revenue"),
    )


def title_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose two titles differ, or either is missing."""
    pairs = _pairs(spark, folder)
    return pairs.filter(profile.mismatches(F.col("title_wiki"), F.col("title_kaggle"))).select(
        "rec_pos", "line_no", "title_wiki", "title_kaggle"
    )


def title_mismatch_kinds(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose titles differ, with whether the difference is cosmetic or real."""
    pairs = _pairs(spark, folder).select("rec_pos", "line_no", "title_wiki", "title_kaggle")
    kinds = pairs.withColumn("kind", mov.title_difference(F.col("title_wiki"), F.col("title_kaggle")))
    return kinds.filter(F.col("kind").isNotNull())


def blank_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Joined pairs whose catalogue title is empty or null."""
    pairs = _pairs(spark, folder)
    return pairs.filter(profile.blank(F.col("title_kaggle"))).select("rec_pos", "line_no", "title_wiki")


def title_pair_sample(spark: SparkSession, folder: str, n: int = 1, seed: int = 42) -> DataFrame:
    """One joined pair drawn at random, repeatably for a seed."""
    pairs = _pairs(spark, folder).select("rec_pos", "line_no", "title_wiki", "title_kaggle")
    return sampling.sample_rows(pairs, n, seed, [F.col("rec_pos"), F.col("line_no")])


def movies_constant_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Film-table columns (and the video flag) holding a single value in every row."""
    table = mov.shape_movies(_joined_films(spark, folder), extra=("video",))
    return profile.constant_columns(table, list(rules.MOVIE_COLUMNS) + ["video"])


def runtime_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Joint distribution of the two running times, 10-minute bins, nulls read as 0."""
    pairs = _pairs(spark, folder)
    return aggregate.joint_bins(pairs, F.coalesce("running_time", F.lit(0.0)), F.coalesce("runtime", F.lit(0.0)), 10, 10)


def budget_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Joint distribution of the two budgets, $10M bins, nulls read as 0."""
    pairs = _pairs(spark, folder)
    return aggregate.joint_bins(
        pairs, F.coalesce("budget_wiki", F.lit(0.0)), F.coalesce(F.col("budget_kaggle").cast("double"), F.lit(0.0)), 1e7, 1e7
    )


def box_office_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Joint distribution of box office and revenue for box office under one billion."""
    pairs = _pairs(spark, folder).filter(F.col("box_office") < 1e9)
    return aggregate.joint_bins(pairs, F.col("box_office"), F.coalesce("revenue", F.lit(0.0)), 1e7, 1e7)


def release_date_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Joint distribution of the two release years over pairs with both dates."""
    pairs = _pairs(spark, folder).filter(
        F.col("release_date_wiki").isNotNull() & F.col("release_date_kaggle").isNotNull()
    )
    return aggregate.joint_bins(pairs, F.year("release_date_wiki"), F.year("release_date_kaggle"), 1, 1)


def build_movies(spark: SparkSession, folder: str) -> DataFrame:
    """The 31-column film table."""
    tables = _tables(spark, folder)
    return mov.build_movies(tables.wiki_records(), tables.film_metadata())


def movies_with_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every film row with zero-filled rating counts per value."""
    tables = _tables(spark, folder)
    movies = mov.build_movies(tables.wiki_records(), tables.film_metadata())
    return mov.with_rating_counts(movies, tables.film_ratings())


def unlinked_film_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Encyclopedia films without an id paired with the one catalogue film of their title and year."""
    tables = _tables(spark, folder)
    return matching.unlinked_film_matches(tables.wiki_records(), tables.film_metadata())


def film_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Every film record and kept catalogue line with the smallest member of the same film."""
    tables = _tables(spark, folder)
    return identities.film_identities(tables.wiki_records(), tables.film_metadata())


def alias_field_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of encyclopedia fields that may mean the same, with the texts they share."""
    return discovery.alias_candidates(_tables(spark, folder).wiki_records())


def uncovered_text_templates(spark: SparkSession, folder: str) -> DataFrame:
    """Money, date and duration texts that no pattern reads, grouped by their shape."""
    return discovery.text_templates(wiki_parse_failures(spark, folder))


def people_track_records(spark: SparkSession, folder: str) -> DataFrame:
    """Per role and credited person: films, and the number, mean and high share of their ratings."""
    return people.track_records(cut_lineage(build_movies(spark, folder)), _ratings(spark, folder))


# ---------------------------------------------------------------- ratings


def _ratings(spark: SparkSession, folder: str) -> DataFrame:
    return _tables(spark, folder).film_ratings()


def ratings_typed(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating with a zone-less UTC timestamp."""
    return rat.typed(_ratings(spark, folder))


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Ratings per film and value."""
    return rat.counts(_ratings(spark, folder))


def rating_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rated film, one count column per rating value."""
    return rat.pivot(_ratings(spark, folder))


def unrated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue films without any rating."""
    tables = _tables(spark, folder)
    return rat.unrated_films(cat.film_ids(tables.film_metadata()), tables.film_ratings())


def ratings_without_film(spark: SparkSession, folder: str) -> DataFrame:
    """Rated film ids matching no kept catalogue film."""
    tables = _tables(spark, folder)
    return rat.ratings_without_film(tables.film_ratings(), cat.film_ids(tables.film_metadata()))


def ratings_repeated_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Rating rows delivered more than once."""
    return rat.repeated_rows(_ratings(spark, folder))


def rating_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Summary statistics of the rating values."""
    return rat.describe(_ratings(spark, folder))


def rating_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Ten equal-width bins of the rating values, empty bins included."""
    return rat.histogram(_ratings(spark, folder))


def ratings_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Null and filled counts per ratings column."""
    return profile.null_profile(_ratings(spark, folder), list(rat.RATING_COLUMNS))


def ratings_sample(spark: SparkSession, folder: str, n: int = 5, seed: int = 42) -> DataFrame:
    """Five ratings drawn at random, repeatably for a seed."""
    ratings = _ratings(spark, folder)
    # The path below the table's own name, so that a copied table gives the same rows.
    within_table = F.regexp_extract(F.col("_metadata.file_path"), r"film_ratings\.parquet(.*)$", 1)
    identity = [within_table, F.col("_metadata.row_index")]
    return sampling.sample_rows(ratings, n, seed, identity).select(*rat.RATING_COLUMNS)


def rating_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate rating quantiles within a rank error of 0.1% of the row count."""
    return rat.approx_quantiles(_ratings(spark, folder))


def film_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Per rated film: ratings, distinct raters, mean rating, high-rating share, last rating time."""
    return rat.film_popularity(_ratings(spark, folder))


def viewer_recommendations(spark: SparkSession, folder: str, moment: int = 1640995200) -> DataFrame:
    """Ten unrated films for every viewer, from what was known at ``moment`` (epoch seconds)."""
    ratings = _tables(spark, folder).viewer_ratings()
    recommended = cut_lineage(recommendations.recommend(ratings, moment))
    recommendations.report(recommended, ratings, moment)
    return recommended


def similar_films(spark: SparkSession, folder: str) -> DataFrame:
    """The ten films liked by most of the same viewers, for every film."""
    return similar.most_similar(_tables(spark, folder).viewer_ratings())


def rating_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequency of each rating value."""
    return rat.value_counts(_ratings(spark, folder))


# ---------------------------------------------------------------- loads


def movies_etl(spark: SparkSession, folder: str, movies_target: str | None = None, ratings_target: str | None = None,
               audit_target: str | None = None) -> DataFrame:
    """The whole job; loads films and ratings (fresh working targets unless given) and reports the rows loaded."""
    tables = _tables(spark, folder)
    result = etl.run(
        tables.wiki_records(), tables.film_metadata(), tables.film_ratings(),
        movies_target or scratch_location(spark, "movies"), ratings_target or scratch_location(spark, "ratings"),
    )
    etl.report_loads(result.audit, audit_target)
    return result.films_with_ratings


def movies_table_append(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Append the film table to a target (a fresh working table unless given); return the target."""
    tables = _tables(spark, folder)
    target = target or scratch_location(spark, "movies")
    etl.load_movies(mov.build_movies(tables.wiki_records(), tables.film_metadata()), target)
    return sinks.read_target(spark, target)


def ratings_bulk_load(spark: SparkSession, folder: str, target: str | None = None, batch_rows: int = etl.DEFAULT_BATCH_ROWS,
                      audit_target: str | None = None) -> DataFrame:
    """Copy the raw ratings to a target in bounded batches, report the rows loaded and return the target."""
    target = target or scratch_location(spark, "ratings")
    loaded = sinks.bulk_load(_ratings(spark, folder), target, batch_size=batch_rows)
    etl.report_loads(sinks.audit_table(spark, {"ratings": loaded}), audit_target)
    return sinks.read_target(spark, target)


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job into fresh working targets and report the rows each load wrote."""
    tables = _tables(spark, folder)
    result = etl.run(
        tables.wiki_records(), tables.film_metadata(), tables.film_ratings(),
        scratch_location(spark, "movies"), scratch_location(spark, "ratings"),
    )
    return result.audit


def _ratings_source(folder: str) -> str:
    """A pattern, as streams read folders or patterns, that matches just the table's own name."""
    return table_path(folder, "film_ratings")[:-1] + "[t]"


def ratings_stream_load(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the ratings into a table exactly once; return the table once all input is in."""
    target = target or scratch_location(spark, "ratings-stream")
    stream = streaming.read_ratings_stream(spark, _ratings_source(folder))
    streaming.start_ratings_load(stream, target, target + "-checkpoint").awaitTermination()
    return spark.read.parquet(target)


def ratings_distinct_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the ratings into a table free of repeated deliveries; return it once all input is in."""
    target = target or scratch_location(spark, "distinct-ratings")
    stream = streaming.read_ratings_stream(spark, _ratings_source(folder))
    streaming.start_distinct_load(stream, target, target + "-checkpoint").awaitTermination()
    return streaming.read_distinct_ratings(spark, target)


def rating_counts_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Maintain rating counts from the ratings stream; return them once all input is in."""
    target = target or scratch_location(spark, "rating-counts")
    stream = streaming.read_ratings_stream(spark, _ratings_source(folder))
    streaming.start_rating_counts(stream, target, target + "-checkpoint").awaitTermination()
    return streaming.read_rating_counts(spark, target)


def low_budget_hit_model(spark: SparkSession, folder: str) -> DataFrame:
    """Low-budget films scored by a model of which films viewers make popular, with its held-out score."""
    tables = _tables(spark, folder)
    movies = mov.build_movies(tables.wiki_records(), tables.film_metadata())
    films = mov.with_rating_counts(movies, tables.viewer_ratings())
    return popularity.fit_and_score(films).scores


def hackathon_release(spark: SparkSession, folder: str, moment: int = 1640995200, target: str | None = None) -> DataFrame:
    """Write hackathon data as known at ``moment`` (epoch seconds), with hidden answers apart; return films with answers."""
    tables = _tables(spark, folder)
    movies = mov.build_movies(tables.wiki_records(), tables.film_metadata())
    target = target or scratch_location(spark, "hackathon")
    return hackathon.read_release(spark, hackathon.write_release(movies, tables.viewer_ratings(), moment, target))
