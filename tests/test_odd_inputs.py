"""Legal but unusual inputs: own keys that clash with derived ones, null ratings, copied and broken files.

All records and files here are made up for the tests.
"""

import json
import logging
import shutil

import pytest
from pyspark.sql import functions as F

from conftest import column_values
from reelsmith.functions import json_values, numbers
from reelsmith.operators import aggregate
from reelsmith.plans import catalogue, movies, popularity, queries, ratings, wiki
from reelsmith.sources.json_records import read_json_records
from reelsmith.sources import files, sinks
from reelsmith.sources.tables import CATALOGUE_SCHEMA, RATINGS_SCHEMA, WIKI_RECORDS_SCHEMA

FILM = {"Director": "X", "imdb_link": "https://www.imdb.com/title/tt0000001/"}


@pytest.fixture
def records_folder(spark, tmp_path):
    def write(*records):
        rows = [(i, r if isinstance(r, str) else json.dumps(r)) for i, r in enumerate(records)]
        spark.createDataFrame(rows, WIKI_RECORDS_SCHEMA).write.parquet(str(tmp_path / "wiki_records.parquet"))
        return str(tmp_path)
    return write


def test_a_trailing_line_end_is_not_part_of_a_number(spark):
    values = ["12", "12\n", " 12"]
    assert column_values(spark, values, numbers.lenient_double) == [12.0, None, None]
    assert column_values(spark, values, numbers.is_signed_digits) == [True, False, False]


def test_ids_with_a_fraction_cannot_be_typed(spark):
    row = dict.fromkeys(CATALOGUE_SCHEMA.fieldNames()) | {"line_no": 1, "adult": "False", "budget": "1"}
    for text, whole in (("12.0", 12), ("12.5", None)):
        lines = spark.createDataFrame([row | {"id": text}], CATALOGUE_SCHEMA)
        assert [r.id for r in catalogue.film_ids(lines).collect()] == [whole]
        if whole is None:
            with pytest.raises(catalogue.CatalogueTypingError):
                catalogue.clean(lines)
        else:
            assert catalogue.clean(lines).first().id == whole


def test_film_without_any_rating_value(spark):
    rows = spark.createDataFrame([(1, 7, None, 5), (2, 8, 4.0, 6)], RATINGS_SCHEMA)
    assert {r.movieId: r.high_share for r in ratings.film_popularity(rows).collect()} == {7: None, 8: 1.0}


def test_own_keys_named_like_derived_ones(spark, records_folder):
    second = FILM | {"imdb_link": "https://www.imdb.com/title/tt0000002/"}
    folder = records_folder(FILM | {"alt_titles": "own", "imdb_id": "own", "Arabic": "A"}, second | {"alt_titles": "kept", "imdb_id": "own"})
    table = {r.rec_pos: r for r in queries.wiki_records_to_table(spark, folder).collect()}
    assert json.loads(table[0].alt_titles) == {"Arabic": "A"} and json.loads(table[1].alt_titles) == "kept"
    sparse = {r.field: (r.rows, r.non_null) for r in queries.wiki_sparse_columns(spark, folder).collect()}
    assert sparse["imdb_id"] == (2, 2) and sparse["alt_titles"] == (2, 2)
    texts = {(r.rec_pos, r.field): r.text for r in queries.wiki_flattened_text(spark, folder).collect()}
    assert texts[0, "alt_titles"] is None and texts[1, "alt_titles"] == "kept"


def test_equal_numbers_make_identical_records(spark, records_folder):
    text = json.dumps(FILM)[:-1]
    folder = records_folder(text + ', "a": 100, "b": [1.5, null]}', text + ', "b": [1.50, null], "a": 1e2}', text + ', "a": 100, "b": [2]}')
    assert {r.rec_pos: r.identical for r in queries.wiki_duplicate_records(spark, folder).collect()} == {1: True, 2: False}


def test_json_arrays_fail_loudly_and_lines_keep_source_order(spark, tmp_path):
    (tmp_path / "bad.json").write_text('[{"a": 1}, {"a": ')
    with pytest.raises(Exception, match="(?i)malformed"):
        read_json_records(spark, str(tmp_path / "bad.json")).collect()
    for name, size in (("a", 1), ("b", 60), ("c", 9)):
        (tmp_path / f"{name}.jsonl").write_text("\n\n".join(json.dumps({"at": f"{name}{i:03}", "pad": "x" * 50}) for i in range(size)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        rows = read_json_records(spark, str(tmp_path / "*.jsonl")).orderBy("rec_pos").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    places = [json.loads(r.body)["at"] for r in rows]
    assert len(places) == 70 and places == sorted(places)


def test_array_file_beyond_the_limit_of_one_parsed_value(spark, tmp_path):
    pad = "x" * 100_000
    with open(tmp_path / "large.json", "w") as file:
        file.write("[" + ",".join(json.dumps({"n": i, "pad": pad}) for i in range(1_400)) + "]")
    assert read_json_records(spark, str(tmp_path / "large.json")).count() == 1_400


def test_sample_ignores_the_folder_and_streams_ignore_siblings(spark, tmp_path):
    rows = spark.range(500).select(
        F.col("id").alias("userId"), (F.col("id") % 9).alias("movieId"), F.lit(3.5).alias("rating"), F.col("id").alias("timestamp"))
    rows.coalesce(1).write.parquet(str(tmp_path / "one" / "film_ratings.parquet"))
    shutil.copytree(tmp_path / "one", tmp_path / "two")
    one, two = (queries.ratings_sample(spark, str(tmp_path / f)).collect() for f in ("one", "two"))
    assert sorted(one) == sorted(two)
    shutil.copytree(tmp_path / "one" / "film_ratings.parquet", tmp_path / "one" / "film_ratings.parquet.old")
    assert queries.ratings_stream_load(spark, str(tmp_path / "one")).count() == 500


def test_bulk_load_reports_its_rows(spark, data_root, tmp_path, caplog):
    with caplog.at_level(logging.INFO):
        loaded = queries.ratings_bulk_load(spark, f"{data_root}/sf0.001", audit_target=str(tmp_path / "audit")).count()
    assert [tuple(r) for r in sinks.read_target(spark, str(tmp_path / "audit")).collect()] == [("ratings", loaded)]
    assert f"ratings: {loaded} rows loaded" in caplog.text


def test_hit_model_over_empty_tables(spark):
    films = movies.with_rating_counts(
        movies.build_movies(spark.createDataFrame([], WIKI_RECORDS_SCHEMA), spark.createDataFrame([], CATALOGUE_SCHEMA)),
        spark.createDataFrame([], RATINGS_SCHEMA))
    assert popularity.fit_and_score(films).scores.count() == 0


def test_dedup_shuffles_parsed_values_only(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.001/wiki_records.parquet")
    plan = wiki.film_columns(wiki.identified_films(rows))._jdf.queryExecution().optimizedPlan().toString()
    window = next(line for line in plan.splitlines() if "Window" in line and "row_number" in line)
    assert "fields" not in window


@pytest.mark.parametrize("values", [
    [1.0, 2.0, float("inf"), 4.0], [float("-inf"), float("inf")], [float("-inf"), -1.0, -1.0, 3.0, 1e308, float("inf")], [float("inf")] * 3,
])
def test_quantiles_with_infinite_values(spark, values):
    df = spark.createDataFrame([(v,) for v in [*values, None]], "x double")
    count, quantiles = aggregate.exact_quantiles(df, ["x"], [0.0, 1 / 3, 1.0])["x"]
    assert count == len(values) and quantiles[0] == min(values) and quantiles[2] == max(values)
    if len(values) == 4:
        assert quantiles[1] == 2.0


def test_equal_numbers_are_one_language_value(spark):
    # Made-up values: numbers in two spellings, alone and in lists.
    texts = ["100", "1e2", "[100, null]", "[1e2, null]", '"100"', '["a", "b"]', '["b", "a"]']
    found = spark.createDataFrame([(t,) for t in texts], "t string").select(F.parse_json("t").alias("v")).select(
        json_values.canonical_value("v").alias("text"))
    assert [json.loads(r.text) for r in found.collect()] == [json.loads(t) for t in texts]
    assert found.distinct().count() == 5
