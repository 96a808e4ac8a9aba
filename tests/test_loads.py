"""Sinks, the whole job and the raw-file readers, round-tripped through files written here."""

import json
from collections import Counter

import pytest
from pyspark.sql import functions as F

from reelsmith.plans import catalogue as cat
from reelsmith.plans import etl
from reelsmith.plans import film_rules as rules
from reelsmith.plans import movies as mov
from reelsmith.plans import queries as q
from reelsmith.sources.json_records import read_json_records
from reelsmith.sources import files, sinks
from reelsmith.sources.tables import FilmTables


def test_append_creates_then_doubles(spark, tmp_path):
    df = spark.createDataFrame([(1, ["a", "b"]), (2, None)], "id bigint, names array<string>")
    target = str(tmp_path / "t")
    assert sinks.append_table(df, target) == 2
    assert sinks.append_table(df, target) == 2
    back = sinks.read_target(spark, target)
    assert back.columns == ["id", "names"]
    assert Counter(tuple(map(str, r)) for r in back.collect()) == Counter({("1", "['a', 'b']"): 2, ("2", "None"): 2})


def test_catalog_table_target(spark):
    df = spark.createDataFrame([(1,)], "id bigint")
    sinks.append_table(df, "reelsmith_test_append")
    sinks.append_table(df, "reelsmith_test_append")
    assert spark.table("reelsmith_test_append").count() == 2


def test_bulk_load_bounds_batches(spark, data_root, tmp_path):
    ratings = FilmTables(spark, f"{data_root}/sf0.001").film_ratings()
    target = str(tmp_path / "ratings")
    written = sinks.bulk_load(ratings, target, batch_size=1000)
    assert written == ratings.count()
    per_file = spark.read.parquet(target).groupBy(F.input_file_name()).count().collect()
    assert max(r["count"] for r in per_file) <= 1000
    assert Counter(tuple(r) for r in spark.read.parquet(target).collect()) == Counter(tuple(r) for r in ratings.collect())


def test_lists_become_json_for_plain_targets(spark):
    df = spark.createDataFrame([(["a", "b"],)], "names array<string>")
    assert sinks.lists_as_json(df).collect()[0][0] == '["a","b"]'


def test_whole_job_loads_and_audits(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    tables = FilmTables(spark, folder)
    movies_target, ratings_target = str(tmp_path / "movies"), str(tmp_path / "ratings")
    result = etl.run(tables.wiki_records(), tables.film_metadata(), tables.film_ratings(), movies_target, ratings_target)
    movies = mov.build_movies(tables.wiki_records(), tables.film_metadata())
    stored = spark.read.parquet(movies_target)
    assert stored.columns == list(rules.MOVIE_COLUMNS)
    assert Counter(map(str, stored.collect())) == Counter(map(str, movies.collect()))
    raw = spark.read.parquet(ratings_target)
    assert raw.schema == tables.film_ratings().schema
    audit = dict(tuple(r) for r in result.audit.collect())
    assert audit == {"movies": movies.filter("kaggle_id is not null").count(), "ratings": tables.film_ratings().count()}
    assert result.films_with_ratings.count() == movies.count()
    etl.run(tables.wiki_records(), tables.film_metadata(), tables.film_ratings(), movies_target, ratings_target)
    assert spark.read.parquet(movies_target).count() == 2 * movies.count()


def test_job_fails_before_writing_on_untypable_catalogue(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    tables = FilmTables(spark, folder)
    target = tmp_path / "movies"
    with pytest.raises(cat.CatalogueTypingError):
        etl.run(tables.wiki_records(), tables.film_metadata(), tables.film_ratings(), str(target), str(tmp_path / "r"))
    assert not target.exists()


def test_registered_load_queries(spark, data_root):
    folder = f"{data_root}/sf0.001"
    ratings = FilmTables(spark, folder).film_ratings()
    assert q.ratings_bulk_load(spark, folder).count() == ratings.count()
    assert q.movies_table_append(spark, folder).count() == q.build_movies(spark, folder).count()
    audit = dict(tuple(r) for r in q.load_audit(spark, folder).collect())
    assert audit["ratings"] == ratings.count()


def test_json_array_and_lines_readers(spark, tmp_path):
    # Made-up records for the test.
    records = [{"title": "A", "Director": "X"}, {"title": "B", "x": [1, None]}]
    (tmp_path / "a.json").write_text(json.dumps(records))
    (tmp_path / "b.json").write_text(json.dumps([{"title": "C"}]))
    array = read_json_records(spark, str(tmp_path / "*.json")).orderBy("rec_pos").collect()
    assert [json.loads(r.body)["title"] for r in array] == ["A", "B", "C"]
    (tmp_path / "lines.jsonl").write_text("\n".join(json.dumps(r) for r in records) + "\n")
    lines = read_json_records(spark, str(tmp_path / "lines.jsonl")).orderBy("rec_pos").collect()
    assert [json.loads(r.body) for r in lines] == records


def test_catalogue_csv_keeps_quoted_newlines(spark, tmp_path):
    # A made-up catalogue line whose overview holds a newline and doubled quotes.
    header = "adult,belongs_to_collection,budget,genres,homepage,id,imdb_id,original_language,original_title,overview," \
             "popularity,poster_path,production_companies,production_countries,release_date,revenue,runtime," \
             "spoken_languages,status,tagline,title,video,vote_average,vote_count"
    line = 'False,,100,[],,7,tt0000007,en,T,"Line one\nline ""two""",1.5,,[],[],1990-01-02,0,90.0,[],Released,,T,False,6.5,3'
    (tmp_path / "m.csv").write_text(header + "\n" + line + "\n")
    rows = files.read_catalogue_csv(spark, str(tmp_path / "m.csv")).collect()
    assert len(rows) == 1 and rows[0].overview == 'Line one\nline "two"' and rows[0].budget == "100"
    clean = cat.clean(files.read_catalogue_csv(spark, str(tmp_path / "m.csv"))).collect()
    assert clean[0].budget == 100 and clean[0].video is False


def test_ratings_csv(spark, tmp_path):
    (tmp_path / "r.csv").write_text("userId,movieId,rating,timestamp\n1,2,3.5,100\n,3,,200\n")
    rows = [tuple(r) for r in files.read_ratings_csv(spark, str(tmp_path / "r.csv")).collect()]
    assert rows == [(1, 2, 3.5, 100), (None, 3, None, 200)]


def test_overwrite_is_refused(spark, tmp_path):
    df = spark.createDataFrame([(1,)], "id bigint")
    with pytest.raises(ValueError):
        sinks.append_table(df, str(tmp_path / "t"), mode="overwrite")


def test_command_line_lists_and_runs_jobs(data_root, tmp_path):
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {**os.environ, "PYTHONPATH": repo}
    listed = subprocess.run([sys.executable, "-m", "reelsmith", "list"], capture_output=True, text=True, env=env, check=True)
    assert "movies_with_ratings" in listed.stdout
    out = str(tmp_path / "counts")
    subprocess.run([sys.executable, "-m", "reelsmith", "rating_value_counts", f"{data_root}/sf0.001", "--output", out,
                    "--master", "local[2]"], capture_output=True, text=True, env=env, check=True, timeout=600)
    assert os.path.isdir(out)
